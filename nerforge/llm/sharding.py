"""Shards that all carry the source mixture of the whole table.

Rows are shuffled by a seeded hash and ranked within their source. Sorting all rows by
fractional rank, (rank + 1/2) / size of the source, interleaves the sources in proportion;
equal cuts of that order are the shards. Ranks and positions come from per-bucket counts,
so a source with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nerforge.llm.ordering import bucket_count, bucket_of, group_key, row_hash, running_total


def interleave_shards(rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id",
                      seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Shard sizes differ by at most one row, and each source's rows by about one per shard.
    Null sources form a source of their own; null and repeated keys and repeated rows are
    placed like any other row. Columns already named ``shard`` or ``slot`` are replaced.
    An empty table gives an empty result.
    """
    rows = rows.drop("shard", "slot")
    buckets = bucket_count(rows.sparkSession)
    one = F.lit(1).cast("long")
    shuffled = (rows.withColumn("_stratum", group_key(source))
                .withColumn("_order", F.xxhash64(F.lit(seed), F.col(key)))
                .withColumn("_tie", row_hash(rows, seed))
                .withColumn("_bucket", bucket_of("_order", buckets)))
    ranked = running_total(shuffled, ["_stratum"], "_bucket", ["_order", "_tie"], one, "_rank")
    odd = 2 * F.col("_rank") + 1
    ranked = (ranked.withColumn("_fraction", odd / (2 * F.col("_rank_all")))
              .withColumn("_bucket", F.floor(F.col("_fraction") * buckets)))
    placed = running_total(ranked, [], "_bucket", ["_fraction", "_stratum", "_order", "_tie"], one, "_place")
    shard = F.expr(f"(_place * {shards}) div _place_all")
    return (placed.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.expr(f"_place - (shard * _place_all + {shards - 1}) div {shards}"))
            .select(*[F.col(f"`{c}`") for c in rows.columns], "shard", "slot"))
