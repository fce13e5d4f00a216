"""Entity tagging, sentence splitting and token labels."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from nerforge.functions.tokens import last_entity_sentence, sentences, tag_entities, token_labels
from nerforge.functions.wikitext import final_text


def value(spark, fn, text):
    return spark.createDataFrame([(text,)], "t string").select(fn(F.col("t")).alias("v")).first().v


def test_tag_entities(spark):
    tagged = lambda c: final_text(tag_entities(c))
    assert value(spark, tagged, "em <[Nova York|Place]> hoje") == "em {Nova_PLACE York_PLACE} hoje"
    assert value(spark, tagged, "sem <[classe]> x") == "sem classe x"
    assert value(spark, tagged, "aberto <[Nova York|Place") == "aberto Nova York|Place"


def test_sentences(spark):
    text = "Ana foi a {Nova_PLACE York_PLACE}. Depois (voltou)! Fim?"
    assert value(spark, sentences, text) == ["Ana foi a { Nova_PLACE York_PLACE } .",
                                             "Depois ( voltou ) !", "Fim ?"]


def test_numbers_initials_and_abbreviations_end_no_sentence(spark):
    assert value(spark, sentences, "S. Paulo tem 3.5 km. O Dr. J. Silva viu 1.234,5 casas.") == [
        "S . Paulo tem 3.5 km .", "O Dr . J . Silva viu 1.234,5 casas ."]


def test_copies_count_once_and_shared_iris_apart(spark):
    from nerforge.operators.sentences import class_balance, sentence_lengths
    rows = [("i", 1, 1, "{ Ana_PERSON } foi ."), ("i", 1, 1, "{ Ana_PERSON } foi ."), ("i", 2, 1, "a { Ana_PERSON Lima_PERSON }"), ("j", 3, None, "")]
    corpus = spark.createDataFrame(rows, "iri string, page_id long, sentence_no int, sentence string")
    assert [tuple(r) for r in class_balance(corpus).collect()] == [("PERSON", 2, 3)]
    assert {tuple(r) for r in sentence_lengths(corpus).collect()} == {
        ("sentence", None, 3, 3), ("span", "PERSON", 1, 2), ("span", "PERSON", 2, 1)}


def test_last_entity_sentence(spark):
    text = "Um <[Ana|Person]>. Dois. Três <[Rio|Place]> aqui. Quatro {x_1}."
    got = value(spark, lambda c: last_entity_sentence(sentences(tag_entities(c))), text)
    assert got.sentence_no == 3 and value(spark, lambda c: final_text(last_entity_sentence(sentences(tag_entities(c)))["sentence"]), text) == "Três { Rio_PLACE } aqui ."
    assert value(spark, lambda c: last_entity_sentence(sentences(c)), "Nada. Aqui.") is None


def test_token_labels(spark):
    got = value(spark, token_labels, "Ana viu { Nova_PLACE York_PLACE } .")
    assert [(t.token, t.label) for t in got] == [("Ana", "O"), ("viu", "O"), ("Nova", "PLACE"),
                                                 ("York", "PLACE"), (".", "O")]
    assert [(t.token, t.label) for t in value(spark, token_labels, "valor { x_1 } {")] == [
        ("valor", "O"), ("{", "O"), ("x_1", "O"), ("}", "O"), ("{", "O")]
