"""Ambiguous names against a plain count of their senses, and senses told apart by context."""

from __future__ import annotations

from collections import defaultdict

from nerforge.operators.senses import name_uses, resolve_ambiguous_names, weigh_senses

COLUMNS = "iri string, form string, entity string"


def by_count(mentions):
    """(iri, form, entity) -> (candidates, frequent), one article after another."""
    articles = defaultdict(lambda: defaultdict(set))
    for iri, form, entity in mentions:
        articles[form][entity].add(iri)
    found = {}
    for iri, form, entity in set(mentions):
        others = {e: len(iris - {iri}) for e, iris in articles[form].items() if iris - {iri}}
        if len(others) > 1 and entity in others:
            found[iri, form, entity] = (len(others), min(others, key=lambda e: (-others[e], e)))
    return found


def test_candidates_and_frequent_senses(spark):
    # Article 0 links everything with one name, so the order of the senses changes without it.
    mentions = [(f"a{i}", f"n{i * j % 5}", f"e{i * i * j % 11}") for i in range(40) for j in range(6)]
    mentions += [("a0", "n1", f"e{i}") for i in range(11)] + [("a1", "n1", "only here"), ("a2", "", "e1"), ("a3", "", "é"), ("a4", "", "é"), ("a5", "", "e1")]
    for most in (1, 50):
        rows = resolve_ambiguous_names(spark.createDataFrame(mentions * 2, COLUMNS), most).collect()
        assert {tuple(r[:3]): tuple(r[3:5]) for r in rows} == by_count(mentions) and len(rows) == len(by_count(mentions))
        assert len({(r.iri, r.form) for r in rows}) == len({(r.iri, r.form, r.chosen) for r in rows})
        if most == 1:
            assert all(r.chosen == r.frequent for r in rows)


def test_other_links_tell_senses_apart(spark):
    mentions = []
    for i in range(60):
        sense, topics = ("Java_(island)", "island") if i % 3 else ("Java_(language)", "language")
        mentions += [(f"a{i}", "Java", sense), (f"a{i}", "world", "World")]
        mentions += [(f"a{i}", f"{topics} {j}", f"{topics}{j}") for j in range(8) if (i + j) % 4]
    rows = resolve_ambiguous_names(spark.createDataFrame(mentions, COLUMNS)).collect()
    assert len(rows) == 60 and all(r.chosen == r.entity for r in rows)
    assert sum(r.frequent == r.entity for r in rows) == 40


def test_uses_are_not_repeated_for_their_senses(spark):
    mentions = [(f"a{i}", form, f"e{i % 20}") for i in range(60) for form in ("n", f"other {i % 7}")]
    weighed = weigh_senses(name_uses(spark.createDataFrame(mentions, COLUMNS)), 10)
    assert {len(r.ranked) for r in weighed.filter("form = 'n'").collect()} == {10}
    assert "Generate" not in weighed._jdf.queryExecution().toString()


def test_without_ambiguous_names(spark):
    assert resolve_ambiguous_names(spark.createDataFrame([], COLUMNS)).count() == 0
    assert resolve_ambiguous_names(spark.createDataFrame([("a", "n", "e"), ("b", "n", "e")], COLUMNS)).count() == 0
