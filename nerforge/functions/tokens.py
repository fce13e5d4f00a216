"""Tokenisation, entity tagging and sentence splitting as column expressions.

A token is a word (letters, marks, digits and '_', joined by inner '-' or ''') or any
other single non-space character. Tagged tokens keep their ``_CLASS`` suffix, so a
tagged span is never split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nerforge.functions.wikitext import SENTINEL, SPAN_END, SPAN_START, once

# Titles and short forms whose full stop belongs to the word and ends no sentence.
ABBREVIATIONS = ["av", "cap", "cf", "cia", "dr", "dra", "ed", "eng", "ex", "fig", "gen", "ltda", "nº", "p", "pag", "pág",
                 "pp", "prof", "profa", "r", "séc", "sr", "sra", "sta", "sto", "vol"]
# Numbers such as 3.5 or 1.234,5 are one word.
WORD = r"(?:\p{N}+(?:[.,]\p{N}+)+|[\p{L}\p{M}\p{N}_]+(?:[-'][\p{L}\p{M}\p{N}_]+)*)"
TOKEN = rf"{WORD}|\S"
TAGGED_TOKEN = rf"(?:{WORD}|\S)(?:_[A-Z]+)?"
# A sentence ends after '.', '!' or '?' and any closing tokens that follow it.
# A full stop after a single capital letter or an abbreviation does not end it.
# Looked up only in front of a full stop, since looking back is slow.
NO_END = r"(?<! \p{Lu}(?:_[A-Z]{1,20})? )(?<!(?i: (?:" + "|".join(ABBREVIATIONS) + r")(?:_[A-Z]{1,20})? ))"
SENTENCE_END = rf" (?:(?=\.){NO_END}(\.(?: [.!?)\]\"])*)|([!?](?: [.!?)\]\"])*)) "
TYPED_MARKER = r"(?s)<\[(.*?)\]>"
TYPED_OPENER = r"<\["
LABEL_SUFFIX = r"^(.+)_([A-Z]+)$"


def typed_marker(form: Column, entity_class: Column) -> Column:
    return F.concat(F.lit("<["), form, F.lit("|"), entity_class, F.lit("]>"))


def tag_span(content: Column) -> Column:
    """``{tok_CLASS tok_CLASS}`` for the content of one typed marker ``form|Class``, its braces as private marks.

    The content is split at its first '|'; without one it is emitted bare.
    """
    has_class = F.instr(content, "|") > 0
    form = F.substring_index(content, "|", 1)
    label = F.upper(F.substring(content, F.instr(content, "|") + 1, 2147483647))
    tokens = F.regexp_extract_all(form, F.lit(TOKEN), 0)
    tagged = once(label, lambda name: F.array_join(F.transform(tokens, lambda t: F.concat(t, F.lit("_"), name)), " "))
    return F.when(has_class, F.concat(F.lit(SPAN_START), tagged, F.lit(SPAN_END))).otherwise(content)


def tag_entities(text: Column) -> Column:
    """Turn every typed marker ``<[form|Class]>`` into a braced span of tagged tokens.

    An opener with no closing ``]>`` after it is dropped and the rest kept. The braces are
    private marks, which tell spans from braces of the text until ``final_text``.
    """
    clean = F.replace(text, F.lit(SENTINEL), F.lit(""))
    wrapped = F.regexp_replace(clean, TYPED_MARKER, SENTINEL + "$1" + SENTINEL)
    pieces = F.split(wrapped, SENTINEL)
    tagged = F.transform(pieces, lambda p, i: F.when(i % 2 == 1, tag_span(p))
                         .otherwise(F.regexp_replace(p, TYPED_OPENER, "")))
    return F.array_join(tagged, "")


def sentences(text: Column) -> Column:
    """The sentences of a text: tokens joined by single spaces, split after end punctuation."""
    tokens = F.regexp_extract_all(text, F.lit(TAGGED_TOKEN), 0)
    joined = F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))
    split = F.split(F.regexp_replace(joined, SENTENCE_END, " $1$2\n"), "\n")
    return F.filter(F.transform(split, lambda s: F.trim(s)), lambda s: s != "")


def has_entity_span(sentence: Column) -> Column:
    """Whether a sentence that isn't final yet holds a tagged span."""
    return sentence.contains(SPAN_START)


def last_entity_sentence(sentence_array: Column) -> Column:
    """struct<sentence_no, sentence> of the last sentence holding an entity span (1-based), or null."""
    numbered = F.transform(sentence_array, lambda s, i: F.struct((i + 1).alias("sentence_no"),
                                                                 s.alias("sentence")))
    return F.try_element_at(F.filter(numbered, lambda x: has_entity_span(x["sentence"])), F.lit(-1))


# Braces are a span only if every token between them has a class.
SPAN_OR_TOKEN = r"\{(?: \S+_[A-Z]+)+ \}(?= |$)|\S+"


def token_labels(sentence: Column) -> Column:
    """array<struct<token, label>> of a tagged sentence.

    Tokens inside a ``{ ... }`` span lose their ``_CLASS`` suffix and take it as label;
    every other token is labelled ``O``. The braces themselves are dropped.
    """
    pieces = F.regexp_extract_all(sentence, F.lit(SPAN_OR_TOKEN), 0)

    def expand(piece):
        inner = F.filter(F.split(F.regexp_replace(piece, r"^\{ | \}$", ""), " "), lambda t: t != "")
        in_span = F.transform(inner, lambda t: F.when(
            t.rlike(LABEL_SUFFIX),
            F.struct(F.regexp_extract(t, LABEL_SUFFIX, 1).alias("token"),
                     F.regexp_extract(t, LABEL_SUFFIX, 2).alias("label")))
            .otherwise(F.struct(t.alias("token"), F.lit("O").alias("label"))))
        plain = F.array(F.struct(piece.alias("token"), F.lit("O").alias("label")))
        return F.when(piece.startswith("{ ") & piece.endswith(" }"), in_span).otherwise(plain)

    return F.flatten(F.transform(pieces, expand))
