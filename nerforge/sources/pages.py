"""The page dump and the edit feed: readers and the XML dump loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("ns", T.IntegerType()),
    T.StructField("revision_id", T.LongType()),
    T.StructField("rev_ts", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

EDIT_SCHEMA = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("ns", T.IntegerType()),
    T.StructField("revision_id", T.LongType()),
    T.StructField("rev_ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("editor", T.StringType()),
])

# The part of a wiki XML dump page that the corpus job needs; other elements are ignored.
XML_PAGE_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("ns", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("revision", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("text", T.StructType([T.StructField("_VALUE", T.StringType())])),
    ])),
])


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAGE_SCHEMA).parquet(path)


def read_edits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EDIT_SCHEMA).parquet(path)


def article_dump(pages: DataFrame) -> DataFrame:
    """The (title, body) pairs the corpus job receives: every stored row, as stored."""
    return pages.select("title", "body")


def read_sequence_dump(spark: SparkSession, path: str) -> DataFrame:
    """A page dump kept as Hadoop SequenceFiles of (title, wikitext) Text pairs."""
    pairs = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(pairs, T.StructType([T.StructField("title", T.StringType()),
                                                      T.StructField("body", T.StringType())]))


def read_wiki_xml(spark: SparkSession, path: str) -> DataFrame:
    """Load a wiki XML dump, one row per ``<page>``, with a fixed schema and no inference.

    Values are read as written (no trimming, no whitespace collapsing), so text comes
    back byte-equal. An empty or self-closed ``<text/>`` reads as ''.
    """
    raw = (spark.read.format("xml")
           .option("rowTag", "page")
           .option("ignoreSurroundingSpaces", "false")
           .option("nullValue", "\u0000no-null\u0000")
           .option("mode", "PERMISSIVE")
           .schema(XML_PAGE_SCHEMA)
           .load(path))
    return raw.select(
        "title", "ns",
        F.col("revision.id").alias("revision_id"),
        F.coalesce(F.col("revision.text._VALUE"), F.lit("")).alias("body"),
    )


def ingest_wiki_xml(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load a wiki XML dump and write it as the staged (title, ns, revision_id, body) page
    table at ``out``; returns the written table.

    This replaces converting the dump to SequenceFiles with an external tool: the XML
    is split by Spark's reader at ``<page>`` boundaries, so a multi-gigabyte dump file
    is read in parallel.
    """
    read_wiki_xml(spark, path).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
