"""Approximate statistics and sampling for sizing a corpus at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forms_per_entity(mentions: DataFrame) -> DataFrame:
    """(entity, forms): distinct forms per linked target.

    Counted exactly: most targets have a few forms, which take far less room than a sketch
    for each target would.
    """
    return mentions.select("entity", "form").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("forms"))


def heavy_link_targets(links: DataFrame, share: float = 0.001) -> DataFrame:
    """(entity, links) for link targets holding at least ``share`` of all accepted lines.

    Counts are exact: per-target counting is one aggregation with map-side combining,
    whose partial results are one row per target and task, so a target holding a third
    of all lines costs no more than any other.
    """
    counts = links.groupBy(F.col("object").alias("entity")).agg(F.count(F.lit(1)).alias("links"))
    total = links.count()
    return counts.filter(F.col("links") >= F.lit(share * total))


def approx_pages_per_class(links: DataFrame, dictionary: DataFrame, rsd: float = 0.004) -> DataFrame:
    """(entity_class, pages): estimated distinct linking pages per dictionary class.

    The links meet the distinct (entity, class) pairs and the pages go straight into
    per-class HyperLogLog sketches, without materialising the distinct (page, class) pairs.
    """
    classes = dictionary.select(F.col("entity").alias("target"), "entity_class").distinct()
    pairs = links.select(F.col("subject").alias("iri"), F.col("object").alias("target"))
    return pairs.join(classes, "target").groupBy("entity_class").agg(F.approx_count_distinct("iri", rsd).alias("pages"))


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int = 7) -> DataFrame:
    """Rows kept independently with probability ``fraction``, decided by a seeded hash of ``key``.

    The decision depends only on the key and the seed, so the same sample comes out on
    any cluster layout, and all rows of a key are kept or dropped together.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return df.filter(u < F.lit(fraction))
