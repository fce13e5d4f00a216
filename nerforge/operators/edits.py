"""Applying the edit feed to the page table.

The rule is a maximum: per page, the version with the greatest (rev_ts, revision_id)
wins among the dump row and all its edits. A maximum is commutative, associative and
idempotent, so the merge gives the same table for any arrival order, for repeated
deliveries and when run twice, and it aggregates map-side: a page edited very often
still reduces to one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE_COLUMNS = ["page_id", "title", "ns", "revision_id", "rev_ts", "body"]


def versions(pages: DataFrame, edits: DataFrame) -> DataFrame:
    """Dump rows and edits as one table of page versions with their operation."""
    base = pages.select(*PAGE_COLUMNS, F.lit("dump").alias("op"))
    changes = edits.select(*PAGE_COLUMNS, "op")
    return base.unionByName(changes)


def latest_versions(versions_df: DataFrame) -> DataFrame:
    """Per page_id, the version with the greatest (rev_ts, revision_id)."""
    payload = F.struct(*[F.col(c) for c in PAGE_COLUMNS if c != "page_id"], F.col("op"))
    order = F.struct("rev_ts", "revision_id")
    latest = versions_df.groupBy("page_id").agg(F.max_by(payload, order).alias("v"))
    return latest.select("page_id", *[F.col(f"v.{c}").alias(c) for c in PAGE_COLUMNS if c != "page_id"],
                         F.col("v.op").alias("op"))


def merge_page_edits(pages: DataFrame, edits: DataFrame) -> DataFrame:
    """The page table after the feed: one row per surviving page, deletes removed."""
    latest = latest_versions(versions(pages, edits))
    return latest.filter(F.col("op") != "delete").select(*PAGE_COLUMNS)


def edit_base_audit(pages: DataFrame, edits: DataFrame, parents: DataFrame) -> DataFrame:
    """Changes that were not made on the version of their page just before them.

    ``parents`` has (edit_id, parent_revision_id). base tells what a change was made on:
    'none', 'other' (an older or later version of the page) or 'unknown' (a revision that
    the feed lacks). Repeated rows count once.
    """
    place = ["page_id", "revision_id", "rev_ts"]
    stored = pages.select(*place, F.lit(None).cast("long").alias("edit_id")).dropDuplicates(["page_id"])
    all_versions = stored.unionByName(edits.select(*place, "edit_id").dropDuplicates(["edit_id"]))
    order = Window.partitionBy("page_id").orderBy("rev_ts", "revision_id", F.col("edit_id").asc_nulls_first())
    changes = (all_versions.withColumn("preceding_revision_id", F.lag("revision_id").over(order))
               .join(parents.dropDuplicates(["edit_id"]), "edit_id")
               .filter(~F.col("parent_revision_id").eqNullSafe(F.col("preceding_revision_id"))))
    known = all_versions.select("page_id", F.col("revision_id").alias("parent_revision_id"), F.lit(True).alias("_known")).distinct()
    base = F.when(F.col("parent_revision_id").isNull(), "none").when(F.col("_known"), "other").otherwise("unknown")
    return (changes.join(known, ["page_id", "parent_revision_id"], "left")
            .select("edit_id", "page_id", "revision_id", "parent_revision_id", "preceding_revision_id", base.alias("base")))


def delay_seconds(edits: DataFrame) -> F.Column:
    return F.floor((F.unix_micros("arrival_ts") - F.unix_micros("rev_ts")) / F.lit(1_000_000)).cast("bigint")


def late_edits(edits: DataFrame, threshold_seconds: int = 86400) -> DataFrame:
    """Distinct changes whose arrival came more than ``threshold_seconds`` after their event time."""
    late = (F.unix_micros("arrival_ts") - F.unix_micros("rev_ts")) > F.lit(threshold_seconds * 1_000_000)
    return (edits.filter(late).dropDuplicates(["edit_id"])
            .select("edit_id", "page_id", "rev_ts", "arrival_ts", delay_seconds(edits).alias("delay_seconds")))
