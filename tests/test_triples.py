"""Classification and parsing of RDF dump lines, on lines written for the test."""

from __future__ import annotations

from nerforge.sources.triples import classify_lines, line_profile, parse_triples

LINES = [
    (1, "# started 2014-01-01"),
    (2, ""),
    (3, "   \t"),
    (4, "<http://pt.dbpedia.org/resource/A> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <http://dbpedia.org/ontology/Person> ."),
    (5, "<http://pt.dbpedia.org/resource/B> <http://p> <http://o> .   "),
    (6, "<http://pt.dbpedia.org/resource/C> <http://p> <http://o>."),
    (7, '<http://pt.dbpedia.org/resource/D> <http://p> "two words"@pt .'),
    (8, " <http://pt.dbpedia.org/resource/E> <http://p> <http://o> ."),
    (9, "<http://pt.dbpedia.org/resource/B> <http://p> <http://o> ."),
    (10, "<a<b>> <p> <o> ."),
]


def frame(spark):
    return spark.createDataFrame(LINES, "line_no bigint, line string")


def test_kinds(spark):
    kinds = {r.line_no: (r.kind, r.fields) for r in classify_lines(frame(spark)).collect()}
    assert kinds[1][0] == "comment"
    assert kinds[2][0] == kinds[3][0] == "blank"
    assert kinds[4] == ("accepted", 4)
    assert kinds[5] == ("accepted", 4)      # trailing blanks are removed first
    assert kinds[6] == ("malformed", 3)     # no blank before the final dot
    assert kinds[7] == ("malformed", 5)     # a literal with a space breaks the layout
    assert kinds[8][0] == "malformed"       # leading blank gives an empty first field
    assert kinds[10][0] == "accepted"


def test_parse_drops_every_bracket(spark):
    rows = {r.line_no: r for r in parse_triples(frame(spark)).collect()}
    assert sorted(rows) == [4, 5, 9, 10]
    assert rows[4].subject == "http://pt.dbpedia.org/resource/A"
    assert rows[4].object == "http://dbpedia.org/ontology/Person"
    assert rows[10].subject == "ab"


def test_profile_counts(spark):
    row = line_profile(frame(spark), "d").collect()[0]
    assert (row.lines, row.comments, row.blanks, row.accepted, row.malformed) == (10, 1, 2, 4, 3)
    assert row.distinct_triples == 3        # lines 5 and 9 are the same triple
