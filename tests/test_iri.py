"""Title-to-IRI keying and percent-decoding."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import functions as F

from nerforge.functions.iri import RESERVED_CHARACTERS, capitalise_first, percent_decode, title_to_iri


def brute_iri(title: str) -> str:
    out = title.replace("%", "%25").replace(" ", "_")
    for ch in RESERVED_CHARACTERS:
        out = out.replace(ch, "%%%02X" % ord(ch))
    return "http://pt.dbpedia.org/resource/" + out


TITLES = ["São Paulo", "100% Pure", 'O "Grande" <Livro>', "C#", "Que? [sim] {não} | `x` ^ \\",
          "Nova_York", "ação", "a  b", "", "Ｗ"]


def test_title_to_iri_matches_rule(spark):
    df = spark.createDataFrame([(t,) for t in TITLES], "title string")
    got = [r.iri for r in df.select(title_to_iri(F.col("title")).alias("iri")).collect()]
    assert got == [brute_iri(t) for t in TITLES]


def test_english_prefix(spark):
    df = spark.createDataFrame([("A B",)], "title string")
    assert df.select(title_to_iri(F.col("title"), "en")).first()[0] == "http://dbpedia.org/resource/A_B"


def test_capitalise_first(spark):
    df = spark.createDataFrame([("ação",), ("x",), ("",), ("éa",)], "t string")
    assert [r[0] for r in df.select(capitalise_first(F.col("t"))).collect()] == ["Ação", "X", "", "Éa"]


def test_percent_decode(spark):
    values = ["Val%C3%A9ria", "100%", "a+b", "%zz", "S%c3%a3o"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(percent_decode(F.col("v"))).collect()]
    assert got == ["Valéria", "100%", "a+b", "%zz", "São"]
    assert got[0] == unquote(values[0])
