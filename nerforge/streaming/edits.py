"""The edit feed as a stream: deduplication, hourly counts, the live page table and the
mentions of new revisions.

Every job here reads ``page_edits`` with ``readStream`` and runs with a checkpoint
folder, so a stopped job restarted on the same checkpoint resumes at the first
unprocessed file and never applies a change twice:

* sinks are either Spark's file sink (exactly-once through its commit log) or a
  ``foreachBatch`` writer that overwrites one folder per batch id, so a batch replayed
  after a failure replaces its own earlier, partial output;
* state (seen edit ids, per-page winning versions, per-hour sets) lives in the state
  store and is checkpointed with the offsets it belongs to.

Each ``run_*`` function runs the stream until the available input is consumed
(``availableNow``) and returns the materialised result; the same plans run unchanged
with a processing-time trigger for a continuously running job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nerforge.functions.wikitext import mention_links
from nerforge.operators.articles import is_redirect
from nerforge.operators.edits import PAGE_COLUMNS, latest_versions, versions
from nerforge.sources.pages import EDIT_SCHEMA

DEDUP_COLUMNS = ["edit_id", "page_id", "revision_id", "rev_ts", "arrival_ts", "op"]


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isFile()


def edit_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``page_edits`` as a stream of new files, read with a fixed schema.

    ``path`` is the folder the feed lands in; a single parquet file is read as its
    folder filtered to that file's name, since a file stream watches folders.
    """
    reader = spark.readStream.schema(EDIT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    if _is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_folder_writer(out: str):
    """foreachBatch writer: one folder per batch id, overwritten on replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")
    return write


# ---------------------------------------------------------------- deduplication


def dedup_edits(stream: DataFrame, redelivery_bound: str | None = None) -> DataFrame:
    """Each edit_id once.

    Without ``redelivery_bound`` the seen ids are kept in the state store for good,
    which is exact for copies arriving any time later. With a bound (for example
    ``"7 days"`` of arrival time between copies) the state of an id is dropped once the
    arrival-time watermark passes it, which keeps the state to the ids of that span.
    """
    if redelivery_bound:
        return (stream.withWatermark("arrival_ts", redelivery_bound)
                .dropDuplicatesWithinWatermark(["edit_id"]))
    return stream.dropDuplicates(["edit_id"])


def run_dedup_edits(spark: SparkSession, source: str, out: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Write each change of the feed once to the parquet table ``out``."""
    stream = dedup_edits(edit_stream(spark, source, max_files_per_trigger)).select(*DEDUP_COLUMNS)
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", out).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _await(query)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- hourly counts


def hourly_page_sets(stream: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Per event-time hour, op and page: the set of distinct edit ids.

    Repeated deliveries fall into the same set, so the count of a set is exact. The
    watermark on ``rev_ts`` keeps an hour's state open for ``lateness`` after the
    latest event seen, so changes arriving up to that late still count in their hour.
    """
    return (stream.withWatermark("rev_ts", lateness)
            .groupBy(F.window("rev_ts", "1 hour").start.alias("window_start"), "op", "page_id")
            .agg(F.collect_set("edit_id").alias("edit_ids")))


def hourly_counts(page_sets: DataFrame) -> DataFrame:
    """Roll the per-page sets up to (window_start, op, changes, pages).

    ``page_sets`` holds every update the stream emitted; a key's latest update has its
    largest set, so the last one per key is taken before summing.
    """
    latest = (page_sets.groupBy("window_start", "op", "page_id")
              .agg(F.max_by("edit_ids", "batch_id").alias("edit_ids")))
    return (latest.groupBy("window_start", "op")
            .agg(F.sum(F.size("edit_ids")).cast("bigint").alias("changes"),
                 F.count(F.lit(1)).alias("pages")))


def run_edits_per_hour(spark: SparkSession, source: str, out: str, checkpoint: str,
                       lateness: str = "30 days", max_files_per_trigger: int | None = None) -> DataFrame:
    sets = hourly_page_sets(edit_stream(spark, source, max_files_per_trigger), lateness)
    query = (sets.writeStream.outputMode("update").foreachBatch(_batch_folder_writer(out))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _await(query)
    return hourly_counts(spark.read.parquet(out))


# ---------------------------------------------------------------- live page table


def winning_edits(stream: DataFrame) -> DataFrame:
    """Per page_id, the edit with the greatest (rev_ts, revision_id) seen so far.

    A maximum ignores arrival order and repeated deliveries, so late or repeated
    changes need no special handling; the state holds one version per edited page.
    """
    payload = F.struct("rev_ts", "revision_id", "title", "ns", "body", "op")
    return (stream.groupBy("page_id").agg(F.max(payload).alias("v"))
            .select("page_id", *[F.col(f"v.{c}").alias(c) for c in PAGE_COLUMNS if c != "page_id"],
                    F.col("v.op").alias("op")))


def page_state(pages: DataFrame, changes: DataFrame) -> DataFrame:
    """The page table: dump rows upserted with the streamed winning edits, deletes applied.

    ``changes`` is the table of winners the stream wrote; deletes stay in it as
    tombstones so that an older change arriving later cannot bring a page back.
    """
    latest = latest_versions(versions(pages, changes.select(*PAGE_COLUMNS, "op")))
    return latest.filter(F.col("op") != "delete").select(*PAGE_COLUMNS)


def run_latest_page_state(spark: SparkSession, pages: DataFrame, source: str, out: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    winners = winning_edits(edit_stream(spark, source, max_files_per_trigger))
    query = (winners.writeStream.outputMode("update").foreachBatch(_batch_folder_writer(out))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _await(query)
    return page_state(pages, spark.read.parquet(out))


def _complete(spark: SparkSession, folder: str, key: str) -> list[int]:
    """Numbers n of the finished tables ``<folder>/<key>=<n>``, ascending."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{key}=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in found or [])


def _folded(spark: SparkSession, pages: DataFrame, out: str) -> tuple[DataFrame, list[int]]:
    """The newest snapshot (the dump before the first one) with the later batches, and their numbers."""
    snapshots = _complete(spark, f"{out.rstrip('/')}-snapshots", "upto")
    batches = [n for n in _complete(spark, out, "batch_id") if not snapshots or n > snapshots[-1]]
    base = (spark.read.parquet(f"{out.rstrip('/')}-snapshots/upto={snapshots[-1]}") if snapshots
            else pages.select(*PAGE_COLUMNS, F.lit("dump").alias("op")))
    if batches:
        base = base.unionByName(spark.read.parquet(*[f"{out.rstrip('/')}/batch_id={n}" for n in batches]).select(*PAGE_COLUMNS, "op"))
    return latest_versions(base), batches


def live_page_state(spark: SparkSession, pages: DataFrame, out: str) -> DataFrame:
    """The page table that the stream at ``out`` keeps current: the newest snapshot and what came after it."""
    return _folded(spark, pages, out)[0].filter(F.col("op") != "delete").select(*PAGE_COLUMNS)


def compact_page_state(spark: SparkSession, pages: DataFrame, out: str) -> None:
    """Fold all finished batches into a new snapshot beside ``out``; the live table stays the same.

    A snapshot is named by its last batch and counts once it is complete, so a run that was
    stopped is simply repeated. Deletes stay in it and outrank older changes that arrive later.
    """
    latest, batches = _folded(spark, pages, out)
    if batches:
        latest.write.mode("overwrite").parquet(f"{out.rstrip('/')}-snapshots/upto={batches[-1]}")


# ---------------------------------------------------------------- mentions of new revisions


def edit_mentions(stream: DataFrame, dictionary: DataFrame, language: str = "pt") -> DataFrame:
    """(edit_id, page_id, form, entity, entity_class) for each distinct change.

    Deletes and redirect bodies give nothing. The dictionary is a static table; the
    join is a stream-static join, shuffled on entity unless the planner finds the
    dictionary small enough to broadcast.
    """
    changes = dedup_edits(stream).filter(
        (F.col("op") != "delete") & F.col("body").isNotNull() & ~is_redirect(F.col("body")))
    mentions = changes.select("edit_id", "page_id",
                              F.explode(mention_links(F.col("body"), language)).alias("m"))
    mentions = mentions.select("edit_id", "page_id", F.col("m.form").alias("form"),
                               F.col("m.entity").alias("entity"))
    return mentions.join(dictionary, "entity").select("edit_id", "page_id", "form", "entity", "entity_class")


def run_edit_mentions(spark: SparkSession, dictionary: DataFrame, source: str, out: str,
                      checkpoint: str, language: str = "pt",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    stream = edit_mentions(edit_stream(spark, source, max_files_per_trigger), dictionary, language)
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", out).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _await(query)
    return spark.read.parquet(out)
