"""The page selection kept current from the edit feed.

Each micro-batch judges its page versions once and writes the verdicts to a folder of its own,
which a replayed batch overwrites. Reading takes the newest version of each page, so arrival
order and repeated deliveries don't matter, and pages that no longer qualify drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nerforge.functions.iri import title_to_iri
from nerforge.functions.wikitext import mention_links
from nerforge.operators.articles import is_redirect
from nerforge.streaming.edits import _await, edit_stream


def judge_versions(versions: DataFrame, dictionary: DataFrame, language: str = "pt") -> DataFrame:
    """(page_id, iri, rev_ts, revision_id, selected): whether each version is an article that mentions a dictionary entity.

    ``versions`` has the columns of the edit feed. Deleted pages, null bodies and redirects don't qualify.
    """
    key = ["page_id", "rev_ts", "revision_id"]
    rows = versions.select(*key, title_to_iri(F.col("title"), language).alias("iri"), "op", "body").dropDuplicates([*key, "iri", "op"])
    articles = rows.filter((F.col("op") != "delete") & F.col("body").isNotNull() & ~is_redirect(F.col("body")))
    mentions = articles.select(*key, F.explode(mention_links(F.col("body"), language)["entity"]).alias("entity"))
    found = mentions.join(dictionary.select("entity"), "entity", "left_semi").select(*key).distinct().withColumn("selected", F.lit(True))
    return rows.select(*key, "iri").join(found, key, "left").withColumn("selected", F.coalesce("selected", F.lit(False)))


def run_selection(spark: SparkSession, dictionary: DataFrame, source: str, out: str, checkpoint: str, language: str = "pt",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Judge all new changes of the feed at ``source``; returns the verdicts written to ``out`` so far."""
    def write(batch: DataFrame, batch_id: int) -> None:
        judge_versions(batch, dictionary, language).write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")

    query = (edit_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _await(query)
    return spark.read.parquet(out)


def current_selection(selected: DataFrame, pages: DataFrame, changes: DataFrame, dictionary: DataFrame, language: str = "pt") -> DataFrame:
    """Distinct (iri) of the selected pages after ``changes``, the verdicts of ``run_selection``.

    IRIs that no changed page has or had keep their place in ``selected``. The others are
    selected if a page that has the IRI now qualifies; of the dump only pages that share an
    IRI or an id with a change are looked at.
    """
    keyed = pages.withColumn("iri", title_to_iri(F.col("title"), language)).withColumn("op", F.lit("dump"))
    ids = changes.select("page_id").distinct()
    moved = changes.select("iri").unionByName(keyed.join(ids, "page_id", "left_semi").select("iri")).distinct()
    near = keyed.join(moved, "iri", "left_semi")
    versions = changes.select("page_id", "iri", "rev_ts", "revision_id", "selected").unionByName(
        judge_versions(near, dictionary, language).select("page_id", "iri", "rev_ts", "revision_id", "selected"))
    latest = versions.groupBy("page_id").agg(F.max(F.struct("rev_ts", "revision_id", "iri", "selected")).alias("v"))
    now = latest.filter("v.selected").select("v.iri").join(moved, "iri", "left_semi")
    return selected.select("iri").join(moved, "iri", "left_anti").unionByName(now).distinct()
