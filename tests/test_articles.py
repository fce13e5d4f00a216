"""Audits of the page table, samples and the selection funnel on small hand-made pages."""

from __future__ import annotations

from nerforge.operators.articles import duplicate_page_rows, redirect_prefix_audit, title_iri_collisions
from nerforge.operators.sketches import bernoulli_sample

R, O = "http://pt.dbpedia.org/resource/", "http://dbpedia.org/ontology/"


def test_page_audits(spark):
    rows = [(1, "A b", "x"), (1, "A b", "x"), (2, "A_b", " #REDIRECT [[C]]"), (3, "C", "#redirecionamento  [[D]]"), (4, "D", "#REDIRECT [[E]]"),
            (5, "E", None), (5, "E", "y"), (6, "F", "#um")]
    pages = spark.createDataFrame(rows, "page_id long, title string, body string")
    assert sorted(tuple(r) for r in duplicate_page_rows(pages).collect()) == [(1, 2, True), (5, 2, False)]
    assert [tuple(r) for r in title_iri_collisions(pages).collect()] == [(R + "A_b", ["A b", "A_b"], 2)]
    assert sorted(tuple(r) for r in redirect_prefix_audit(pages).collect()) == [(2, "A_b", " #REDIRECT"), (3, "C", "#redirecionamento")]


def test_sample_depends_on_the_key_alone(spark):
    rows = spark.range(20000).selectExpr("id", "id % 3 AS other")
    sample = {r.id for r in bernoulli_sample(rows, "id", 0.01).collect()}
    assert sample == {r.id for r in bernoulli_sample(rows.repartition(7), "id", 0.01).collect()} and 140 < len(sample) < 260
