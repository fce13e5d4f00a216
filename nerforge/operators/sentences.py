"""Sentence corpus: tagged spans, sentence splitting, entity-sentence selection and
token-level training rows. All steps are narrow: no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nerforge.functions.tokens import (has_entity_span, last_entity_sentence, sentences,
                                       tag_entities, token_labels)
from nerforge.functions.wikitext import final_text


def tag_articles(articles: DataFrame) -> DataFrame:
    """Turn typed markers into braced spans, e.g. ``{Nova_PLACE York_PLACE}``.

    Their braces stay private marks until ``finished`` or ``select_sentences``.
    """
    return articles.withColumn("text", tag_entities(F.col("text")))


def finished(rows: DataFrame, column: str = "text") -> DataFrame:
    """Write the private marks of a text or sentence column as plain braces and pipes."""
    return rows.withColumn(column, final_text(F.col(column)))


def split_sentences(articles: DataFrame) -> DataFrame:
    """(iri, sentence_no, sentence): one row per sentence, numbered from 1 within its row."""
    extra = [c for c in articles.columns if c not in ("iri", "text")]
    return articles.select("iri", *extra, F.posexplode(sentences(F.col("text"))).alias("pos", "sentence")) \
        .select("iri", *extra, (F.col("pos") + 1).cast("int").alias("sentence_no"), "sentence")


def entity_sentences(sentence_rows: DataFrame) -> DataFrame:
    """Sentences holding a tagged span, in their final form."""
    return finished(sentence_rows.filter(has_entity_span(F.col("sentence"))), "sentence")


def last_entity_sentences(articles: DataFrame) -> DataFrame:
    """(iri, sentence_no, sentence): per tagged article row, its last sentence holding a
    span; sentence '' and sentence_no null when none does.

    Fused with splitting, so an article that shares its IRI with another row still gives
    one row each and no shuffle is needed.
    """
    extra = [c for c in articles.columns if c not in ("iri", "text")]
    last = last_entity_sentence(sentences(F.col("text")))
    return articles.select("iri", *extra, last["sentence_no"].cast("int").alias("sentence_no"),
                           F.coalesce(final_text(last["sentence"]), F.lit("")).alias("sentence"))


def select_sentences(articles: DataFrame, keep: str = "last") -> DataFrame:
    """``keep='last'`` gives one row per article row; ``keep='all'`` every entity sentence."""
    if keep == "last":
        return last_entity_sentences(articles)
    if keep == "all":
        return entity_sentences(split_sentences(articles))
    raise ValueError("keep must be 'last' or 'all'")


def distinct_sentences(corpus: DataFrame) -> DataFrame:
    """One row per (page_id, sentence_no): the copies of a page that is stored more than once go."""
    return corpus.dropDuplicates(["page_id", "sentence_no"])


def token_rows(corpus: DataFrame) -> DataFrame:
    """(iri, sentence_no, token_no, token, label): one training row per token, braces
    removed, label the upper-case class inside spans and ``O`` outside."""
    extra = [c for c in corpus.columns if c not in ("iri", "sentence_no", "sentence")]
    exploded = corpus.filter(F.col("sentence") != "").select(
        "iri", *extra, "sentence_no", F.posexplode(token_labels(F.col("sentence"))).alias("pos", "t"))
    return exploded.select("iri", *extra, "sentence_no", (F.col("pos") + 1).cast("int").alias("token_no"),
                           F.col("t.token").alias("token"), F.col("t.label").alias("label"))


def sentence_lengths(corpus: DataFrame) -> DataFrame:
    """(kind, label, tokens, n): how many sentences, and spans of each class, have how many tokens."""
    text = F.regexp_replace("sentence", r"(^| )[{}](?= |$)", "")
    spans = F.transform(F.regexp_extract_all("sentence", F.lit(r"\{ ([^{}]+) \}"), 1), lambda s: F.struct(
        F.lit("span").alias("kind"), F.regexp_extract(s, r"_([A-Z]+)$", 1).alias("label"), F.size(F.split(s, " ")).alias("tokens")))
    whole = F.struct(F.lit("sentence").alias("kind"), F.lit(None).cast("string").alias("label"), F.size(F.split(F.trim(text), " +")).alias("tokens"))
    return (corpus.filter(F.col("sentence") != "").select(F.inline(F.concat(F.array(whole), spans)))
            .groupBy("kind", "label", "tokens").agg(F.count(F.lit(1)).alias("n")))


def class_balance(corpus: DataFrame) -> DataFrame:
    """Per label: sentences holding it and entity tokens carrying it, before training.

    Stored copies of a page count once; pages that share an IRI count each.
    """
    tokens = token_rows(distinct_sentences(corpus)).filter(F.col("label") != "O")
    return (tokens.groupBy("label")
            .agg(F.count_distinct("page_id", "sentence_no").alias("sentences"), F.count(F.lit(1)).alias("tokens")))
