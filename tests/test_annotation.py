"""Annotation against a brute-force version: apply the ordered replacement list one
replacement at a time with plain string replacement, as the corpus job describes it."""

from __future__ import annotations

from nerforge.operators.mentions import annotate_articles, group_replacements

P = "http://pt.dbpedia.org/resource/"


def brute_annotate(text, replacements):
    for form, entity, entity_class in replacements:
        text = text.replace("{[" + form + "|" + entity + "]}", "<[" + form + "|" + entity_class + "]>")
    return text


def brute_order(typed):
    return sorted(typed, key=lambda r: (-len(r[2]), r[2], r[0], r[1]))


ARTICLES = [
    ("a1", "{[Ana|" + P + "Ana]} viu {[Rio|" + P + "Rio]} e {[Ana|" + P + "Ana]} . {[X|" + P + "X]} fim"),
    ("a2", "{[Sol|" + P + "Sol]} e {[Lua|" + P + "Lua]}"),
    ("a3", "nada aqui"),
]
# Typed mentions: 'Rio' is both Organisation and Place (the longer class name wins),
# 'Ana' appears twice, 'Lua' is typed twice as Person; a3 has none and must vanish.
TYPED = [
    ("a1", "Ana", P + "Ana", "Person"), ("a1", "Ana", P + "Ana", "Person"),
    ("a1", "Rio", P + "Rio", "Place"), ("a1", "Rio", P + "Rio", "Organisation"),
    ("a2", "Lua", P + "Lua", "Person"), ("a2", "Lua", P + "Lua", "Person"),
]


def test_matches_sequential_replacement(spark):
    rendered = spark.createDataFrame(ARTICLES, "iri string, text string")
    typed = spark.createDataFrame(TYPED, "iri string, form string, entity string, entity_class string")
    got = {r.iri: r.text for r in annotate_articles(rendered, typed).collect()}
    expected = {}
    for iri, text in ARTICLES:
        reps = brute_order([(f, e, c) for i, f, e, c in TYPED if i == iri])
        if reps:
            expected[iri] = brute_annotate(text, reps)
    assert got == expected
    assert "<[Rio|Organisation]>" in got["a1"]


def test_replacement_order(spark):
    typed = spark.createDataFrame(TYPED, "iri string, form string, entity string, entity_class string")
    got = {r.iri: [tuple(x) for x in r.replacements] for r in group_replacements(typed).collect()}
    for iri in ("a1", "a2"):
        assert got[iri] == brute_order([(f, e, c) for i, f, e, c in TYPED if i == iri])
