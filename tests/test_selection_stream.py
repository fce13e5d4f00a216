"""The streamed page selection over restarts and repeated deliveries, and articles to write."""

from __future__ import annotations

import datetime as dt

from nerforge.operators.red_links import red_link_articles
from nerforge.sources.pages import EDIT_SCHEMA, PAGE_SCHEMA
from nerforge.streaming.selection import current_selection, run_selection

P = "http://pt.dbpedia.org/resource/"


def ts(day):
    return dt.datetime(2026, 7, day)


PAGES = [(1, "A", 0, 10, ts(1), "[[Ana]]"), (1, "A", 0, 10, ts(1), "[[Ana]]"), (2, "B", 0, 20, ts(1), "x"), (3, "C", 0, 30, ts(1), "[[Ana]]"),
         (4, "D D", 0, 40, ts(1), "[[Ana]]"), (5, "D_D", 0, 50, ts(1), "[[Ana]]"), (6, "Only in dump", 0, 60, ts(1), "x"), (7, "Old", 0, 70, ts(1), "[[Ana]]")]
BATCHES = [
    [(100, 1, "A", 0, 11, ts(3), ts(3), "edit", "no link now", "u"), (101, 2, "B", 0, 21, ts(3), ts(3), "edit", "[[Ana|x]]", "u"),
     (102, 3, "C", 0, 31, ts(3), ts(3), "delete", None, "u"), (103, 7, "New", 0, 71, ts(3), ts(3), "edit", "[[Ana]]", "u")],
    [(101, 2, "B", 0, 21, ts(3), ts(9), "edit", "[[Ana|x]]", "u"), (104, 3, "C", 0, 29, ts(2), ts(9), "edit", "[[Ana]] older than the delete", "u"),
     (105, 4, "D D", 0, 41, ts(4), ts(9), "edit", "#REDIRECT [[Ana]]", "u"), (106, 9, "E", 0, 90, ts(4), ts(9), "create", "{{x|[[Ana]]}}", "u")],
]


def test_selection_follows_the_feed(spark, scratch_dir):
    dictionary = spark.createDataFrame([(P + "Ana", "Person"), (P + "Ana", "Place")], "entity string, entity_class string")
    pages = spark.createDataFrame(PAGES, PAGE_SCHEMA)
    before = spark.createDataFrame([(P + x,) for x in ("A", "C", "D_D", "Only_in_dump", "Old")], "iri string")
    feed, out, checkpoint = (f"{scratch_dir}/{x}" for x in ("feed", "out", "checkpoint"))
    seen = []
    for batch in [*BATCHES, []]:
        if batch:
            spark.createDataFrame(batch, EDIT_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        changes = run_selection(spark, dictionary, feed, out, checkpoint)
        seen.append(sorted(r["iri"].removeprefix(P) for r in current_selection(before, pages, changes, dictionary).collect()))
    # D D is a redirect now, but another page has the same IRI and still qualifies.
    assert seen == [["B", "D_D", "New", "Only_in_dump"]] * 3


def test_red_links(spark):
    pages = spark.createDataFrame([("Rio Azul",), ("Rio Verde",), ("Ana Lima",), ("Ana Reis",), ("Sol",)], "title string")
    mentions = [("a", "x", "Rio_Azul"), ("a", "x", "Rio_Verde"), ("b", "x", "Ana_Lima"), ("b", "x", "Ana_Reis"), ("b", "sol", "Sol"),
                ("a", "Rio Preto", "Rio_Preto"), ("b", "Rio Preto", "Rio_Preto"), ("b", "o rio", "Rio_Preto"), ("a", "y", "Ana_Dias"), ("a", "y", "Ana_Dias"), ("c", "sol", "Outro_Sol")]
    dictionary = [("Rio_Azul", "Place"), ("Rio_Verde", "Place"), ("Ana_Lima", "Person"), ("Ana_Reis", "Person"), ("Ana_Dias", "Place"), ("Ana_Dias", "Organisation")]
    got = red_link_articles(spark.createDataFrame([(i, f, P + e) for i, f, e in mentions], "iri string, form string, entity string"), pages,
                            spark.createDataFrame([(P + e, c) for e, c in dictionary], "entity string, entity_class string"))
    assert {tuple(r)[0].removeprefix(P): tuple(r)[1:] for r in got.collect()} == {
        "Rio_Preto": (1, 2, [], "Place"), "Ana_Dias": (2, 1, ["Organisation", "Place"], "Person"), "Outro_Sol": (2, 1, [], None)}
