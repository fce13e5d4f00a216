"""Page selection, name tables and link audits on small hand-made tables, against plain-Python walks."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from nerforge.operators import  selection
from nerforge.operators.mentions import type_mentions

PAGES = [f"p{k}" for k in range(40)]
# One target holds most links; some lines repeat.
LINKS = [(p, "hub") for p in PAGES] + [(p, f"t{k % 7}") for k, p in enumerate(PAGES)] + [("p1", "hub"), ("p3", "nowhere"), ("q", "t1")]
DICTIONARY = [("hub", "Place"), ("hub", "Organisation"), ("t1", "Person"), ("t1", "Person"), ("t2", "Place"), ("unlinked", "Place")]
CLASSES = defaultdict(set)
for entity, entity_class in DICTIONARY:
    CLASSES[entity].add(entity_class)


@pytest.fixture(scope="module")
def links(spark):
    return spark.createDataFrame([(i, s, "link", o) for i, (s, o) in enumerate(LINKS)], "line_no long, subject string, predicate string, object string")


@pytest.fixture(scope="module")
def dictionary(spark):
    return spark.createDataFrame(DICTIONARY, "entity string, entity_class string")


@pytest.fixture(scope="module")
def mentions(spark):
    rows = [("a", "Ana", "t1"), ("b", "Ana", "t1"), ("b", "Ana", "t2"), ("b", "Ana", "t2"), ("c", "X", "nowhere"), ("c", "Hub", "hub")]
    return spark.createDataFrame(rows, "iri string, form string, entity string")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_selected_pages(spark, links, dictionary):
    topics = spark.createDataFrame([("p1", "isPrimaryTopicOf"), ("p1", "isPrimaryTopicOf"), ("q", "isPrimaryTopicOf"), ("p2", "page"), ("x", "isPrimaryTopicOf")],
                                   "subject string, line string").selectExpr("*", "'url' AS object")
    chosen = selection.selected_pages(selection.linking_pages(links, dictionary), selection.primary_topics(topics))
    assert bag(chosen) == Counter([("p1",), ("q",)])
    articles = spark.createDataFrame([("p1", "a"), ("p1", "a"), ("p2", "b")], "iri string, body string")
    assert bag(selection.select_articles(articles, chosen)) == Counter({("p1", "a"): 2})
    assert bag(selection.linked_classes(links, dictionary)) == Counter({(s, c) for s, o in LINKS for c in CLASSES[o]})


def test_no_job_runs_while_a_plan_is_built(spark, links, dictionary):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "")
    selection.linking_pages(links, dictionary)
    selection.linked_classes(links, dictionary)
    assert list(tracker.getJobIdsForGroup("planning")) == []
