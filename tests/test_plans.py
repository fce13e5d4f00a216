"""Plan shape: selected articles are rendered once, after the selection."""

from __future__ import annotations

from pyspark.sql import functions as F

from nerforge.functions.wikitext import render
from nerforge.operators.articles import drop_empty, render_articles
from nerforge.operators.selection import select_articles


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_render_runs_once_above_the_semi_join(spark):
    articles = spark.createDataFrame([("i1", "a [[B]] <math>x</math>"), ("i2", "c")], "iri string, body string")
    pages = spark.createDataFrame([("i1",)], "iri string")
    result = drop_empty(render_articles(select_articles(articles, pages)))
    plan = physical_plan(result)
    # The renderer writes this phrase for math blocks; it appears once per rendering.
    assert plan.count("math expression") == 1
    assert [r.iri for r in result.collect()] == ["i1"]


def test_naive_projection_would_render_twice(spark):
    """The trap the operator avoids: a plain projection lets the filter copy the renderer."""
    articles = spark.createDataFrame([("i1", "a [[B]]"), ("i2", "c")], "iri string, body string")
    pages = spark.createDataFrame([("i1",)], "iri string")
    naive = select_articles(articles, pages).select("iri", render(F.col("body")).alias("text"))
    assert physical_plan(naive.filter(F.col("text") != "")).count("math expression") == 2
