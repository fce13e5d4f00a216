"""Connected components by alternating large-star and small-star steps.

Every step is a minimum per node (pre-aggregated before its shuffle) and a join, so a hub
with very many neighbours costs one row per neighbour and never a group in one task. The
edges are written to the shared checkpoint folder after each round; a lost executor only
costs the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nerforge.session import stage


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Rows (node, component) for nodes that are not their component's smallest node.

    Edges with a null end and loops are ignored. A node that is missing in the result is
    its own component's smallest node.
    """
    a, b = F.col(source), F.col(target)
    edges = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    edges, seen = stage(edges, "components"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                                                F.struct(F.col("u"), F.col("m").alias("v")))).alias("e"))
        edges = stage(small.select("e.*").filter("u <> v").distinct(), "components")
