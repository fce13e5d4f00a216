"""Mixing sources to target weights with integer block quotas.

Targets: sources share the token budget by weight, but none is repeated more than
``most_repeats`` times; what a capped source leaves is shared again among the others.
Quotas: the budget is cut in blocks of equally many tokens and the blocks are allotted one
by one to the source with the highest quotient target / (2 k + 1), k being the blocks it
has (the Sainte-Laguë method). Selection: a source's documents are laid out in a seeded
order, repeated as often as needed, and its quota takes that many blocks of it. The order
has short documents around the place where the last repeat ends, so the quota is met
closely although documents stay whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nerforge.llm.ordering import bucket_count, bucket_of, group_key, lookup_side, row_hash, running_total

#: Words separated by ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text"):
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, source: str = "source", cycle: int = 3) -> DataFrame:
    """Weights 1, 2 .. ``cycle``, repeating, to the distinct sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last()))
    return sources.select(source).distinct().select(source, (F.pmod(place - 1, F.lit(cycle)) + 1).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, most_repeats: int) -> DataFrame:
    """Add ``target`` to rows (_stratum, source_size, weight), one per source.

    Every source gets min(most_repeats * size, level * weight) with one level for all, found
    by running sums over the sources in the order in which they reach their cap.
    """
    order = Window.orderBy("_reach", "_stratum")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    capped = (sizes.withColumn("_cap", F.when(F.col("weight") > 0, F.lit(float(most_repeats)) * F.col("source_size")).otherwise(0.0))
              .withColumn("_reach", F.when(F.col("weight") > 0, F.col("_cap") / F.col("weight")).otherwise(-1.0)))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = capped.withColumn("_level", F.when(weight_left > 0, left / weight_left))
    fits = F.when((F.col("_level") <= F.col("_reach")) & (F.col("weight") > 0), F.struct("_reach", "_stratum", "_level"))
    level = F.min(fits).over(everything)["_level"]
    return (levels.withColumn("target", F.least(F.col("_cap"), F.coalesce(level * F.col("weight"), F.col("_cap"))))
            .drop("_cap", "_reach", "_level"))


def block_quotas(targets: DataFrame, block_tokens: int) -> DataFrame:
    """Add ``blocks``: whole blocks allotted to each source by highest quotients.

    A source's number of blocks is near its exact share. Seats well below it are certain;
    only the quotients around the share compete, a few for each source.
    """
    everything = Window.partitionBy()
    share = F.col("target") / block_tokens
    seats = F.round(F.sum("target").over(everything) / block_tokens)
    reach = F.ceil(F.col("_share") * F.count(F.lit(1)).over(everything) / (2 * F.greatest(F.col("_seats"), F.lit(1))) + 0.5) + 1
    rows = (targets.withColumn("_share", share).withColumn("_seats", seats).withColumn("_reach", reach)
            .withColumn("_sure", F.greatest(F.lit(0), F.floor("_share") - F.col("_reach")).cast("long"))
            .withColumn("_open", (F.col("_seats") - F.sum("_sure").over(everything)).cast("long")))
    quotients = (rows.filter("target > 0")
                 .select("_stratum", "target", "_open", F.explode(F.sequence(F.col("_sure"), F.floor(F.col("_share") + F.col("_reach")))).alias("_k"))
                 .withColumn("_place", F.row_number().over(Window.orderBy((F.col("target") / (2 * F.col("_k") + 1)).desc(), "_stratum", "_k")))
                 .filter("_place <= _open")
                 .groupBy("_stratum").agg(F.count(F.lit(1)).alias("_won")))
    return (rows.join(quotients, "_stratum", "left")
            .withColumn("blocks", F.when(F.col("target") > 0, F.col("_sure") + F.coalesce("_won", F.lit(0))).otherwise(0))
            .drop("_share", "_seats", "_reach", "_sure", "_open", "_won"))


def mix_sources(rows: DataFrame, weights: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id",
                shards: int = 16, block_tokens: int = 64, most_repeats: int = 3, seed: int = 29) -> DataFrame:
    """Add to every row what the mix takes of it.

    ``weights`` has one row (source, weight) per source; a source without one has weight 0.
    New columns: ``source_size`` and ``target`` of the row's source in tokens, ``repeats``
    (how often the mix holds the row, 0 to most_repeats), ``taken`` (repeats * size) and
    ``mix_shards`` (for each repeat the shard whose quota its block fills). A source's
    quota is dealt to the shards in whole blocks that differ by at most one. A document
    belongs to the block that holds its middle, so a source's tokens miss its target by
    at most half a document and a few blocks.

    Null sources form one source; null sizes count 0; repeated rows are mixed like others.
    A source without tokens has target 0 and is not taken. Columns of the new names are
    replaced. The same input and seed give the same mix.
    """
    new = ["source_size", "target", "repeats", "taken", "mix_shards"]
    rows = rows.drop(*[c for c in new if c != size])
    named = (rows.withColumn("_stratum", group_key(source)).withColumn("_size", F.coalesce(F.col(size), F.lit(0)).cast("long"))
             .withColumn("_order", F.xxhash64(F.lit(seed), F.col(key)))
             .withColumn("_tie", row_hash(rows, seed)))
    sizes = named.groupBy("_stratum").agg(F.sum("_size").alias("source_size"))
    weighed = weights.select(group_key(source).alias("_stratum"), "weight").groupBy("_stratum").agg(F.max("weight").alias("weight"))
    sizes = sizes.join(weighed, "_stratum", "left").withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    quotas = block_quotas(source_targets(sizes, most_repeats), block_tokens).select("_stratum", "source_size", "target", "blocks")
    # The share of documents that the last repeat takes comes first, long ones leading; the rest follows, short ones leading.
    share = F.when(F.col("source_size") > 0, F.expr(f"(blocks * {block_tokens}) % source_size / source_size")).otherwise(0.0)
    length = F.floor(F.log2(F.col("_size") + 1)).cast("int")
    buckets = max(4, bucket_count(rows.sparkSession) // 8)
    place = F.when(bucket_of("_order", 1 << 20) < share * (1 << 20), 63 - length).otherwise(64 + length)
    named = named.join(lookup_side(quotas, "source-quotas"), "_stratum").withColumn("_bucket", place * buckets + bucket_of("_order", buckets))
    laid = running_total(named, ["_stratum"], "_bucket", ["_order", "_tie"], F.col("_size"), "_offset")
    middle = F.expr("2 * _offset + _size")
    reach = F.expr(f"2 * blocks * {block_tokens}")
    times = F.when((reach > middle) & (F.col("source_size") > 0),
                   F.least(F.expr(f"(2 * blocks * {block_tokens} - _middle + 2 * source_size - 1) div (2 * source_size)"),
                           F.lit(most_repeats))).otherwise(0)
    block = lambda turn: F.floor((F.col("_middle") + 2 * turn * F.col("source_size")) / (2 * block_tokens))
    filled = F.when(F.col("repeats") > 0, F.transform(F.sequence(F.lit(0), F.col("repeats") - 1), lambda turn: F.pmod(
        block(turn), F.lit(shards)).cast("int"))).otherwise(F.array().cast("array<int>"))
    return (laid.withColumn("_middle", middle).withColumn("repeats", times.cast("int"))
            .withColumn("taken", F.col("repeats") * F.col("_size")).withColumn("mix_shards", filled)
            .select(*[F.col(f"`{c}`") for c in rows.columns], *new))
