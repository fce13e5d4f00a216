"""Positions in a seeded order, computed in buckets so that no task ever holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from nerforge.session import stage


def bucket_count(spark: SparkSession) -> int:
    """Buckets per group: a few for each shuffle partition, so it grows with the cluster's setting."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_key(column: str) -> Column:
    """A non-null key for a grouping column; null is a group of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def row_hash(df: DataFrame, seed: int) -> Column:
    """A hash of the whole row: rows that still tie are identical and interchangeable."""
    columns = [F.col(f"`{f.name}`") for f in df.schema if not isinstance(f.dataType, (MapType, VariantType))]
    return F.xxhash64(F.lit(seed), *columns)


def bucket_of(hash_column: str, buckets: int) -> Column:
    """Equal ranges of a 64-bit hash, in hash order."""
    high = F.shiftright(F.col(hash_column), 32) + F.lit(1 << 31)
    return F.shiftright(high * F.lit(buckets), 32)


def lookup_side(table: DataFrame, name: str, most_rows: int = 200_000) -> DataFrame:
    """A table to join to wide rows: written once, and broadcast if it has at most ``most_rows`` rows."""
    table = stage(table, name)
    return F.broadcast(table) if table.count() <= most_rows else table


def running_total(rows: DataFrame, group: list[str], bucket: str, order: list[str], value: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of the group, and ``name``_all: over the whole group.

    Rows are ordered by bucket, then by ``order``. Sums per bucket are accumulated first;
    a window then only runs inside one bucket. ``group`` may be empty.
    """
    whole = Window.partitionBy(*group)
    sums = rows.groupBy(*group, bucket).agg(F.sum(value).alias("_sum"))
    sums = sums.select(*group, bucket,
                       F.coalesce(F.sum("_sum").over(whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)),
                                  F.lit(0)).alias("_before"),
                       F.sum("_sum").over(whole).alias(f"{name}_all"))
    inside = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(lookup_side(sums, "bucket-sums"), [*group, bucket])
            .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_before"))


def next_in_order(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: the next smaller ``key`` of the table; the smallest key is followed by the largest.

    Keys are dealt into ranges, which are written with their number; only the border of each
    range looks into the one before. Keys have to be distinct and not null.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stage(rows.repartitionByRange(parts, key).withColumn("_range", F.spark_partition_id()), "ranges")
    last = ranged.groupBy("_range").agg(F.max(key).alias("_last"))
    border = F.coalesce(F.lag("_last").over(Window.orderBy("_range")), F.max("_last").over(Window.partitionBy()))
    inside = F.lag(key).over(Window.partitionBy("_range").orderBy(key))
    return (ranged.withColumn(name, inside).join(last.select("_range", border.alias("_border")), "_range")
            .withColumn(name, F.coalesce(name, "_border")).drop("_range", "_border"))
