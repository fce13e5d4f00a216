"""Infobox parameters with nested and broken brackets, and classes learnt from templates."""

from __future__ import annotations

from nerforge.functions.brackets import infoboxes
from nerforge.operators.infoboxes import article_infoboxes, classes_from_infoboxes, infobox_conflicts, infobox_facts


def test_nested_brackets_stay_in_values():
    assert infoboxes("a {{Info/Cidade | nome = [[Rio|O Rio]] {{nb|x=1|y}} = z|vazio=| área =\n 3 |solto|nome2=a<!-- |b=c -->d}} b") == [
        ("Info/Cidade", [("nome", "[[Rio|O Rio]] {{nb|x=1|y}} = z"), ("área", "3"), ("1", "solto"), ("nome2", "ad")])]


def test_broken_brackets_are_text():
    # '[[' is left open within the box, so it is text and its pipe parts; the last '{{' never closes.
    assert infoboxes("{{Info/A|x=[[y|z=1}} ]] {{Info/B|q=2") == [("Info/A", [("x", "[[y"), ("z", "1")])]
    assert infoboxes("}} [[a]] {{Info/A}} <!-- {{Info/B|x=1}}") == [("Info/A", [])]


def test_boxes_within_boxes_and_repeated_parameters():
    assert infoboxes("{{Caixa|{{ Info/X|a=1|a=2|b=3|b= |{{Info/Y|c=4}}}}}}") == [
        ("Info/X", [("a", "2"), ("1", "{{Info/Y|c=4}}")]), ("Info/Y", [("c", "4")])]
    assert infoboxes("{{Caixa|a=1}}") == []


def test_facts_and_classes(spark):
    body = "{{Info/%s|nome=N}}"
    pages = [(1, "a", body % "P"), (1, "a", body % "P"), (2, "b", body % "P"), (3, "c", body % "P" + body % "P"), (4, "d", body % "Q"), (5, "e", body % "Q"), (6, "f", "nada")]
    boxes = article_infoboxes(spark.createDataFrame(pages, "page_id long, iri string, body string"))
    facts = infobox_facts(boxes).collect()
    assert len(facts) == 6 and ("c", 2, "Info/P", "nome", "N") in {tuple(r)[1:] for r in facts}
    dictionary = spark.createDataFrame([("a", "Person"), ("a", "Person"), ("b", "Person"), ("b", "Place"), ("d", "Place")], "entity string, entity_class string")
    # Two of three articles with P are persons; one of two with Q is a place, which isn't more than half.
    assert [tuple(r) for r in classes_from_infoboxes(boxes, dictionary).collect()] == [("c", "Person")]


def test_conflicts_between_templates_and_dictionary(spark):
    body = "{{Info/%s|nome=N}}"
    pages = [(1, "a", body % "P"), (2, "b", body % "P"), (3, "c", body % "P"), (4, "d", body % "P"), (5, "e", body % "P"), (3, "c", body % "P"), (6, "f", body % "Q")]
    dictionary = [("a", "Person"), ("b", "Person"), ("b", "Place"), ("c", "Place"), ("c", "Organisation"), ("c", "Place"), ("d", "Person"), ("f", "Place")]
    boxes = article_infoboxes(spark.createDataFrame(pages, "page_id long, iri string, body string"))
    found = infobox_conflicts(boxes, spark.createDataFrame(dictionary, "entity string, entity_class string")).collect()
    assert [tuple(r) for r in found] == [("c", "Info/P", ["Person"], ["Organisation", "Place"])]
