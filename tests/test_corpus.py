"""The corpus job on small pages whose links hold pipes, stand in code, or share a page with braces."""

from __future__ import annotations

import pytest

from nerforge.plans.corpus import build_corpus, selection

P = "http://pt.dbpedia.org/resource/"
TRIPLE = "subject string, predicate string, object string, line string"


@pytest.fixture(scope="module")
def corpus(spark):
    bodies = {
        "Piped": "[[Ana|Ana | Lima]] foi.",
        "Code": "Texto. <source>[[Ana]]</source> <math>x</math>",
        "Braces": "[[Ana]] foi. O valor { x_1 } segue.",
        "Untyped": "[[Nada|a | b]] e [[Ana]].",
        "None": "[[Nada]] aqui.",
    }
    pages = spark.createDataFrame([(k, title, body) for k, (title, body) in enumerate(bodies.items())], "page_id long, title string, body string")
    types = spark.createDataFrame([(P + "Ana", "rdf:type", "http://dbpedia.org/ontology/Person", "")], TRIPLE)
    built = build_corpus(pages, types, types.limit(0), filter_references=False)
    return {r["iri"].removeprefix(P): r["sentence"] for r in built.collect()}


def test_sentences(corpus):
    assert corpus == {
        "Piped": "{ Ana_PERSON |_PERSON Lima_PERSON } foi .",
        "Code": "",
        "Braces": "{ Ana_PERSON } foi .",
        "Untyped": "a | b e { Ana_PERSON } .",
    }


def test_popular_targets_are_split(spark):
    """A target that most pages link to is dealt to several tasks of the page selection."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        links = spark.range(20_000).selectExpr("concat('p', id) subject", "'l' predicate", f"if(id % 3 > 0, '{P}Hub', concat('{P}', id)) object", "'' line").repartition(8)
        types = spark.range(300).selectExpr(f"if(id = 0, '{P}Hub', concat('{P}', id)) subject", "'t' predicate", "'http://dbpedia.org/ontology/Place' object", "'' line")
        topics = spark.range(20_000).selectExpr("concat('p', id) subject", "'t' predicate", "'u' object", "'isPrimaryTopicOf' line")
        chosen = selection(types, types.limit(0), links, topics)
        assert chosen.count() == 13333 + 99
        chosen.collect()
        assert "skew=true" in chosen._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
