"""Merging the edit feed into the page table, batch and streamed, with restarts."""

from __future__ import annotations

import datetime as dt
import os

from nerforge.operators.edits import merge_page_edits
from nerforge.sources.pages import EDIT_SCHEMA, PAGE_SCHEMA
from nerforge.streaming.edits import (hourly_counts, run_dedup_edits, run_edits_per_hour,
                                      run_latest_page_state)
from tests.compare import rows_of


def ts(day, hour=0):
    return dt.datetime(2026, 7, day, hour)


PAGES = [(1, "A", 0, 10, ts(1), "a0"), (1, "A", 0, 10, ts(1), "a0"),   # stored twice
         (2, "B", 0, 20, ts(1), "b0"), (3, "C", 0, 30, ts(1), "c0")]
# edit_id, page_id, title, ns, revision_id, rev_ts, arrival_ts, op, body, editor
EDITS = [(100, 1, "A", 0, 11, ts(2), ts(2), "edit", "a1", "u"),
         (101, 2, "B", 0, 21, ts(3), ts(3), "delete", None, None),
         (102, 9, "N", 0, 90, ts(3), ts(3), "create", "n0", "u"),
         (101, 2, "B", 0, 21, ts(3), ts(4), "delete", None, None),         # delivered twice
         (103, 1, "A", 0, 12, ts(5), ts(5), "edit", "a2", None),
         (104, 2, "B", 0, 22, ts(2), ts(20), "edit", "late", "u"),          # late, older than the delete
         (105, 3, "C2", 0, 31, ts(4), ts(25), "edit", "c1", "u")]          # late, wins


def test_batch_merge(spark):
    pages = spark.createDataFrame(PAGES, PAGE_SCHEMA)
    edits = spark.createDataFrame(EDITS, EDIT_SCHEMA)
    got = {r.page_id: (r.title, r.revision_id, r.body) for r in merge_page_edits(pages, edits).collect()}
    assert got == {1: ("A", 12, "a2"), 3: ("C2", 31, "c1"), 9: ("N", 90, "n0")}


def write_feed(spark, rows, folder, parts):
    """Write the feed as ``parts`` files in arrival order, as it would land over time."""
    df = spark.createDataFrame(rows, EDIT_SCHEMA).orderBy("arrival_ts", "edit_id").toPandas()
    size = -(-len(df) // parts)
    paths = []
    for i in range(parts):
        chunk = df.iloc[i * size:(i + 1) * size]
        if len(chunk):
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            spark.createDataFrame(chunk, EDIT_SCHEMA).coalesce(1).write.parquet(path + ".tmp")
            paths.append(path)
    return paths


def move_in(src_dir, feed_dir, name):
    """Make one written file visible to the stream, as a new file landing in its folder."""
    part = [f for f in os.listdir(f"{src_dir}/{name}.tmp") if f.endswith(".parquet")][0]
    os.rename(f"{src_dir}/{name}.tmp/{part}", f"{feed_dir}/{name}")


def test_stream_restart_gives_batch_result(spark, scratch_dir):
    staged, feed = f"{scratch_dir}/staged", f"{scratch_dir}/feed"
    os.makedirs(staged)
    os.makedirs(feed)
    paths = write_feed(spark, EDITS, staged, 3)
    names = [os.path.basename(p) for p in paths]
    pages = spark.createDataFrame(PAGES, PAGE_SCHEMA)
    out, ckpt = f"{scratch_dir}/state", f"{scratch_dir}/ckpt"
    dedup_out, dedup_ckpt = f"{scratch_dir}/dedup", f"{scratch_dir}/dedup-ckpt"
    move_in(staged, feed, names[0])
    run_latest_page_state(spark, pages, feed, out, ckpt)
    run_dedup_edits(spark, feed, dedup_out, dedup_ckpt)
    for name in names[1:]:                                   # restart after each new file
        move_in(staged, feed, name)
        state = run_latest_page_state(spark, pages, feed, out, ckpt)
        dedup = run_dedup_edits(spark, feed, dedup_out, dedup_ckpt)
    state = run_latest_page_state(spark, pages, feed, out, ckpt)   # and once with nothing new
    dedup = run_dedup_edits(spark, feed, dedup_out, dedup_ckpt)
    expected = merge_page_edits(pages, spark.createDataFrame(EDITS, EDIT_SCHEMA))
    assert rows_of(state.toPandas(), state.columns) == rows_of(expected.toPandas(), state.columns)
    assert dedup.count() == len({e[0] for e in EDITS})
    assert dedup.select("edit_id").distinct().count() == dedup.count()


def test_hourly_counts_with_late_rows(spark, scratch_dir):
    feed = f"{scratch_dir}/feed"
    os.makedirs(feed)
    staged = f"{scratch_dir}/staged"
    os.makedirs(staged)
    for name in [os.path.basename(p) for p in write_feed(spark, EDITS, staged, 2)]:
        move_in(staged, feed, name)
    got = run_edits_per_hour(spark, feed, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", max_files_per_trigger=1)
    got = {(r.window_start, r.op): (r.changes, r.pages) for r in got.collect()}
    assert got == {(ts(2), "edit"): (2, 2), (ts(3), "delete"): (1, 1), (ts(3), "create"): (1, 1),
                   (ts(5), "edit"): (1, 1), (ts(4), "edit"): (1, 1)}


def test_hourly_rollup_takes_latest_update(spark):
    sets = spark.createDataFrame(
        [(ts(1), "edit", 1, [1], 0), (ts(1), "edit", 1, [1, 2], 3), (ts(1), "edit", 2, [5], 1)],
        "window_start timestamp, op string, page_id bigint, edit_ids array<bigint>, batch_id int")
    row = hourly_counts(sets).first()
    assert (row.changes, row.pages) == (3, 2)


def test_mentions_of_streamed_edits(spark, scratch_dir):
    from nerforge.streaming.edits import run_edit_mentions
    rows = [(1, 1, "A", 0, 11, ts(2), ts(2), "edit", "[[Ana]] {{x|[[Rio]]}} [[Sem tipo]]", "u"), (1, 1, "A", 0, 11, ts(2), ts(3), "edit", "[[Ana]]", "u"),
            (2, 2, "B", 0, 12, ts(2), ts(2), "edit", "#REDIRECT [[Ana]]", "u"), (3, 2, "B", 0, 13, ts(3), ts(3), "delete", None, "u")]
    spark.createDataFrame(rows, EDIT_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/feed")
    base = "http://pt.dbpedia.org/resource/"
    dictionary = spark.createDataFrame([(base + "Ana", "Person"), (base + "Rio", "Place")], "entity string, entity_class string")
    got = run_edit_mentions(spark, dictionary, f"{scratch_dir}/feed", f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    assert [tuple(r) for r in got.collect()] == [(1, 1, "Ana", base + "Ana", "Person")]
