"""The pipeline on invented documents with planted copies, benchmark text, odd rows and clashing columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size string, target int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """200 clean documents (0 to 199), near copies (200 to 219), holders of a benchmark item (300 to 304) and odd rows."""
    rng, place = random.Random(8), str(tmp_path_factory.mktemp("tables"))
    words = lambda n: [rng.choice("kmnprst") + rng.choice("aeiou") + rng.choice("lmnrst") + rng.choice(["a", "el", "on", "ir"]) for _ in range(n)]
    item = words(30)
    docs = [(k, words(rng.randrange(60, 120)), "big" if k % 3 else f"s{k % 4}") for k in range(200)]
    docs += [(200 + k, [*docs[k][1], "end"], "big") for k in range(20)]
    docs += [(300 + k, words(50) + item[15:] + item[:15] + words(50), None) for k in range(5)]
    rows = [(i, " ".join(text), "xx" if i % 5 else None, source, 1, 0.5, "s", 7) for i, text, source in docs]
    odd = [(400, None), (401, ""), (402, "12 34"), (403, "Short one")]
    rows += [(i, text, None, None, None, None, None, None) for i, text in odd] + [rows[50]] * 2
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string").write.parquet(f"{place}/benchmark.parquet")
    return place


def test_stages_keep_clean_documents_and_drop_the_others(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, function in pipeline.STAGES:
        docs = function(spark, docs, folder)
        path = f"{folder}/{name}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = sorted(r["doc_id"] for r in docs.select("doc_id").collect())
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
    clean = list(range(200))
    assert kept["language"] == sorted([*clean, 50, 50, *range(200, 220), *range(300, 305), 403])
    assert kept["near_duplicates"] == [*clean, *range(300, 305), 403]
    assert kept["decontamination"] == [*clean, 403]
    assert set(kept["mixing"]) <= {*clean, 403} and max(map(kept["mixing"].count, clean)) <= 3
    assert kept["sharding"] == kept["mixing"]
    assert docs.filter("doc_id < 200 AND (score <> 0.5 OR size <> 's' OR target <> 7)").count() == 0


def test_different_texts_stay_whatever_their_ids(spark, folder):
    rows = [(None, "one text without id"), (None, "another text without id"), (7, "first text of seven"), (7, "second text of seven"),
            (8, "a text twice"), (8, "a text twice"), (None, "a text twice")]
    kept = pipeline.distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, rows[:5]))


def test_benchmark_text_goes_whatever_its_id(spark, folder):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").filter("item_id = 1").first()["text"]
    rows = [(None, item), (7, item), (7, "clean text of seven"), (None, "clean text without id"), (None, None)]
    kept = pipeline.without_benchmarks(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, rows[2:]))


def test_stages_accept_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, function in pipeline.STAGES:
        assert function(spark, docs, folder).count() == 0
