"""From raw documents to training shards: language filter, deduplication, decontamination, mixture, shards.

Every stage takes (spark, docs, folder) and returns a DataFrame. Its result is written as
Parquet and read again as the next one's ``docs``, so a lost executor costs one stage at
most. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nerforge.llm.decontamination import benchmark_overlap
from nerforge.llm.languages import UNKNOWN, identify_languages, learn_languages
from nerforge.llm.mixing import cycling_weights, mix_sources, word_count
from nerforge.llm.near_duplicates import near_duplicates, text_node
from nerforge.llm.ordering import row_hash
from nerforge.llm.sharding import interleave_shards
from nerforge.session import stage

SHARDS = 16

#: Share of a text's n-grams that its language has to know, give or take three standard deviations of chance.
LEAST_KNOWN = 0.1


def packed(docs: DataFrame, *needed: str | Column) -> DataFrame:
    """The whole rows in one column, ``document``, beside what an operator needs, so that no other column can clash."""
    return docs.select(F.struct("*").alias("document"), *needed)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose text is in a known language.

    Languages are learned from the documents that name theirs. Null and empty texts, texts
    without a letter and texts of whose n-grams no language knows enough go. The fewer n-grams
    a text has, the more their known share varies by chance, and the lower is what it needs.
    Repeated rows and rows with other nulls are kept. If no document names a language, all of
    them go.
    """
    judged = identify_languages(packed(docs, "text"), learn_languages(docs))
    chance = F.sqrt(F.lit(LEAST_KNOWN * (1 - LEAST_KNOWN)) / F.char_length("text"))
    return judged.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_KNOWN - 3 * chance)).select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: 80% of the five-word runs in common.

    The document with the smallest doc_id stays. Documents without words are no duplicates
    of each other. Rows are told apart by all their columns, so different texts stay if they
    share a doc_id or have none. Of fully equal rows one stays.
    """
    rows = packed(docs, "doc_id", "text", row_hash(docs, 1).alias("one"), row_hash(docs, 2).alias("two"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "one", "two")
    kept = near_duplicates(rows.select(order.alias("row"), "text"), key="row").filter("kept").select("row.one", "row.two")
    return rows.select("document", "one", "two").join(kept, ["one", "two"], "left_semi").dropDuplicates(["one", "two"]).select("document.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold at least half of the words of a benchmark item.

    Null and empty texts, null ids and repeated rows are kept if their text is clean. Only
    the text decides, whatever the doc_id.
    """
    rows = packed(docs, "text", text_node("text").alias("node"))
    found = benchmark_overlap(rows.select("node", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"), key="node")
    return rows.select("document", "node").join(found.select("node"), "node", "left_anti").select("document.*")


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' shares of all words match their weights.

    Sources weigh 1, 2, 3 in turn. A document occurs up to three times, as repeated rows.
    Null sources form one source; documents without words weigh nothing and follow their
    source's order.
    """
    rows = packed(docs, "doc_id", "source", word_count("text").alias("size"))
    return (mix_sources(rows, cycling_weights(docs), shards=SHARDS)
            .withColumn("turn", F.explode(F.array_repeat(F.lit(1), F.col("repeats")))).select("document.*"))


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal all documents, repeated ones included, into shards that carry the same mixture of sources."""
    return interleave_shards(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near_duplicates", distinct_documents),
    ("decontamination", without_benchmarks),
    ("mixing", mixture),
    ("sharding", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name)
    return docs
