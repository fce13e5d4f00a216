"""Edit audits, name changes and compaction of the live page table on small invented histories."""

from __future__ import annotations

from datetime import datetime

from nerforge.operators.edits import PAGE_COLUMNS, edit_base_audit, merge_page_edits
from nerforge.streaming.edits import compact_page_state, live_page_state

DAY = lambda n: datetime(2026, 1, n)
PAGE = "page_id long, title string, ns int, revision_id long, rev_ts timestamp, body string"


def page(page_id, revision, day, body="x"):
    return (page_id, f"t{page_id}", 0, revision, DAY(day), body)


def test_edit_base_audit(spark):
    pages = spark.createDataFrame([page(1, 10, 1), page(1, 10, 1), page(2, 20, 1)], PAGE)
    edits = [(1, *page(1, 11, 2)), (1, *page(1, 11, 2)), (2, *page(1, 12, 3)), (3, *page(1, 13, 4)), (4, *page(3, 30, 2)), (5, *page(2, 21, 2)), (6, *page(2, 22, 3))]
    parents = spark.createDataFrame([(1, 10), (2, 10), (3, 99), (4, None), (5, None)], "edit_id long, parent_revision_id long")
    got = edit_base_audit(pages, spark.createDataFrame(edits, "edit_id long, " + PAGE), parents)
    assert sorted(tuple(r) for r in got.collect()) == [(2, 1, 12, 10, 11, "other"), (3, 1, 13, 99, 12, "unknown"), (5, 2, 21, None, 20, "none")]


def test_compaction_never_changes_the_live_table(spark, scratch_dir):
    pages = spark.createDataFrame([page(1, 1, 1), page(2, 2, 1), page(3, 3, 1, None)], PAGE)
    batches = [[(*page(1, 5, 5, "new"), "edit"), (*page(2, 6, 6, None), "delete")], [(*page(2, 4, 3, "late"), "edit"), (*page(4, 7, 7), "create")], [(*page(1, 8, 8), "edit")]]
    out, seen = f"{scratch_dir}/live", spark.createDataFrame([], PAGE + ", op string")
    for number, batch in enumerate(batches):
        rows = spark.createDataFrame(batch, PAGE + ", op string")
        rows.write.parquet(f"{out}/batch_id={number}")
        seen = seen.unionByName(rows)
        expected = sorted(merge_page_edits(pages, seen).collect())
        assert sorted(live_page_state(spark, pages, out).collect()) == expected
        for _ in range(2 - number % 2):
            compact_page_state(spark, pages, out)
        assert sorted(live_page_state(spark, pages, out).collect()) == expected
    assert live_page_state(spark, pages, out).columns == PAGE_COLUMNS
