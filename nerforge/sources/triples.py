"""RDF line dumps: read, classify, parse into triples, and quarantine malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nerforge.functions.triples import (ACCEPTED, BLANK, COMMENT, MALFORMED, field, is_accepted,
                                        line_fields, line_kind)

TRIPLE_COLUMNS = ["line_no", "subject", "predicate", "object"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A dump stored as a (line_no, line) table."""
    return spark.read.schema("line_no long, line string").parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A dump stored as plain text files, one triple per line, numbered in file order."""
    text = spark.read.text(path).withColumnRenamed("value", "line")
    return text.select((F.monotonically_increasing_id() + 1).alias("line_no"), "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``kind`` (comment, blank, accepted, malformed) and ``fields`` (field count)."""
    return (lines.withColumn("kind", line_kind(F.col("line")))
            .withColumn("fields", F.size(line_fields(F.col("line"))).cast("int")))


def parse_triples(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Accepted lines as (line_no, subject, predicate, object); comments, blanks and
    malformed lines are left out. ``keep_line`` also keeps the raw ``line``."""
    line = F.col("line")
    parsed = (lines.filter(is_accepted(line))
              .select("line_no", field(line, 1).alias("subject"), field(line, 2).alias("predicate"),
                      field(line, 3).alias("object"), "line"))
    return parsed if keep_line else parsed.drop("line")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither comments, blank, nor well-formed triples, with their field count."""
    return (classify_lines(lines).filter(F.col("kind") == MALFORMED)
            .select("line_no", "line", "fields"))


def quarantine(lines: DataFrame, path: str) -> None:
    """Write the malformed lines of a dump, with line_no and line, to ``path``."""
    malformed_lines(lines).select("line_no", "line").write.mode("errorifexists").parquet(path)


def line_profile(lines: DataFrame, dump: str) -> DataFrame:
    """One row of line counts by kind and the number of distinct accepted triples.

    Counting and the distinct count happen in one aggregation; the distinct count is of
    the bracket-stripped (subject, predicate, object).
    """
    kinds = lines.withColumn("kind", line_kind(F.col("line")))
    line = F.col("line")
    triple = F.when(F.col("kind") == ACCEPTED, F.struct(
        field(line, 1).alias("s"), field(line, 2).alias("p"), field(line, 3).alias("o")))
    return kinds.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == COMMENT).alias("comments"),
        F.count_if(F.col("kind") == BLANK).alias("blanks"),
        F.count_if(F.col("kind") == ACCEPTED).alias("accepted"),
        F.count_if(F.col("kind") == MALFORMED).alias("malformed"),
        F.count_distinct(triple).alias("distinct_triples"),
    ).select(F.lit(dump).alias("dump"), "*")
