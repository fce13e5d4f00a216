"""Importance of resources by PageRank over the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nerforge.session import stage


def resolved_links(links: DataFrame, finals: DataFrame) -> DataFrame:
    """Distinct (source, target) links between resources, aliases replaced by what they stand for.

    ``finals`` holds (alias, final) from ``resolve_redirect_chains``; aliases without an end stay.
    """
    names = finals.filter("final IS NOT NULL")
    pairs = links.select(F.col("subject").alias("source"), F.col("object").alias("target")).distinct()
    for side in ("source", "target"):
        pairs = pairs.join(names.select(F.col("alias").alias(side), "final"), side, "left").withColumn(side, F.coalesce("final", side)).drop("final")
    return pairs.distinct()


#: How many links deep the score is followed between two written tables.
ROUNDS = 4


def page_rank(links: DataFrame, damping: float = 0.85, error: float = 5e-4) -> DataFrame:
    """(entity, score) for every end of the distinct (source, target) links; the scores sum to 1.

    A resource without links of its own passes its score on to all others alike. That only
    scales the scores, so the rounds leave it out and the sum is set right at the end.

    Each pass follows the links ``ROUNDS`` steps further and adds what arrives. If no resource
    gets more than q times what it got in the pass before, then all later passes together bring
    it at most q / (1 - q) times the last one. The passes end when that is at most ``error`` of
    every score, however many resources there are.
    """
    links = stage(links, "links")
    # Numbers in place of names keep the rounds small.
    names = stage(links.select(F.explode(F.array("source", "target")).alias("entity")).distinct()
                  .withColumn("id", F.monotonically_increasing_id()), "resources")
    for side in ("source", "target"):
        links = links.join(names.select(F.col("entity").alias(side), F.col("id").alias(f"_{side}")), side)
    links = stage(links.select(F.col("_source").alias("source"), F.col("_target").alias("target")), "numbered-links")
    degrees = links.groupBy("source").agg(F.count(F.lit(1)).alias("links"))
    shares = stage(links.join(degrees, "source").select("source", "target", (damping / F.col("links")).alias("share")), "link-shares")

    def follow(scores: DataFrame) -> DataFrame:
        """What arrives one link further."""
        arriving = scores.join(shares, scores["id"] == shares["source"])
        return arriving.groupBy(F.col("target").alias("id")).agg(F.sum(F.col("score") * F.col("share")).alias("score"))

    start = names.select("id", F.lit(1.0).alias("score"))
    step = start
    for _ in range(ROUNDS - 1):
        step = start.unionByName(follow(step)).groupBy("id").agg(F.sum("score").alias("score"))
    ranks = stage(step.select("id", "score", F.col("score").alias("total")), "ranks")
    left = None
    while left is None or left > error:
        step = ranks.filter("score > 0").select("id", "score")
        for _ in range(ROUNDS):
            step = follow(step)
        rows = step.select("id", "score", F.lit(0.0).alias("before"), F.col("score").alias("total")).unionByName(
            ranks.select("id", F.lit(0.0).alias("score"), F.col("score").alias("before"), "total"))
        ranks = stage(rows.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("score", "before", "total")]), "ranks")
        growth, part = ranks.filter("score > 0").agg(F.max(F.col("score") / F.col("before")), F.max(F.col("score") / F.col("total"))).first()
        left = 0.0 if growth is None else part * growth / (1 - growth) if growth < 1 else None
    whole = ranks.agg(F.sum("total")).first()[0]
    return ranks.join(names, "id").select("entity", (F.col("total") / F.lit(whole)).alias("score"))
