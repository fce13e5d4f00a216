"""One job per operator over the tables of a folder, each taking (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nerforge.llm import (
    decontamination,
    fingerprints,
    languages,
    mixing,
    near_duplicates,
    packing,
    quality,
    sharding,
    toxicity,
    url_filters,
    warc,
)
from nerforge.llm.ordering import next_in_order
from nerforge.llm.samples import labelled_sample

SHARDS = 16

#: Host suffix, path prefix and verdict of the URL rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Rows of one fold by doc_id, which no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(True))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read all records back through their index and describe them."""
    place = warc.archive_folder(spark)
    index = warc.write_archives(table(spark, folder, "pages"), place)
    return warc.read_records(index, place).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "archive", "offset", "length")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into shards that carry the source mixture of the whole table, sizes equal in rows."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return sharding.interleave_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of as many words as all documents hold takes each document, sources weighing 1, 2, 3 in turn."""
    rows = table(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix_sources(rows, mixing.cycling_weights(rows), shards=SHARDS).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats", "mix_shards")


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the text and language of three quarters of them."""
    documents = table(spark, folder, "documents")
    filters = languages.learn_languages(documents.filter(~held_out(4, 2)))
    return (languages.identify_languages(documents.select("doc_id", "text"), filters)
            .select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score"))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the labels."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    sample = labelled_sample(documents, table(spark, folder, "labels").filter(~held_out(3, 1)), "toxic", most=4000)
    return (toxicity.score_toxicity(documents, toxicity.learn_toxicity(sample))
            .select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "hits"))


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, learned from four fifths of the labels."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    sample = labelled_sample(documents, table(spark, folder, "labels").filter(~held_out(5, 0)), "quality", most=5000)
    return (quality.score_quality(documents, quality.learn_quality(sample))
            .select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and tell how alike the fingerprints are.

    The edited copy has the last half of the text replaced by the start of the next document
    in descending doc_id; it shows how the fingerprint follows an edit.
    """
    documents = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = fingerprints.band_lexicon(documents)
    marked = fingerprints.add_fingerprint(documents, lexicon)
    half = (F.char_length("text") / 2).cast("int")
    order = next_in_order(documents.select("doc_id", half.alias("half")), "doc_id", "next_id")
    follower = order.alias("o").join(marked.alias("n"), F.col("o.next_id") == F.col("n.doc_id")).select(
        "o.doc_id", F.expr("left(n.text, o.half)").alias("tail"), F.col("n.marks").alias("next_marks"))
    edited = marked.join(follower, "doc_id").select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), "marks", "next_marks",
        F.concat(F.expr("left(text, char_length(text) - char_length(text) div 2)"), "tail").alias("edited"))
    return fingerprints.add_fingerprint(edited, lexicon, "edited", "edited_marks").select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprints.as_text("marks").alias("fingerprint"), fingerprints.as_text("edited_marks").alias("edited_fingerprint"),
        fingerprints.likeness("marks", "edited_marks").alias("near_edited"), fingerprints.likeness("marks", "next_marks").alias("near_next"))


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: 80% or more of their two-word shingles in common."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle_words=2, percent=80)


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """An allow or block verdict for every page URL, blocks spreading over redirects and canonical links."""
    pages = table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(pages.select("page_id", "url"), url_filters.page_links(pages), rules).select(
        "page_id", "host", "path", "rule", "verdict", "component")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds at least half of a benchmark item's words, with the places of the shared runs."""
    return decontamination.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def pack_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Tokenize all documents and pack their pieces into sequences of 2,048 tokens.

    ``ranks`` is the tokenizer's rank file, by default the byte-level one of TOKENIZER_DIR.
    """
    ranks = packing.read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = packing.token_pieces(table(spark, folder, "documents"), ranks)
    return packing.pack_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
