"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nerforge.session import stage


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Rows (label, text, weight): at most ``most`` documents of each label 0 and 1, those with the least key hash.

    The weight is the number of labelled rows that one of the sample stands for. Null keys
    and labels are left out. Only the sample's keys are broadcast; its texts are written once.
    """
    labels = labels.filter(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
    counts = {row["label"]: row["n"] for row in labels.filter("label IN (0, 1)").groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = [labels.filter(F.col("label") == k).orderBy(F.xxhash64("_key"), "_key").limit(most)
              .withColumn("weight", F.lit(max(1.0, counts.get(k, 0) / most))) for k in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1]).withColumnRenamed("_key", key)
    return stage(documents.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("label", "text", "weight"), "labelled-sample")
