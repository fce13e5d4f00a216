"""Template stripping, link parsing and rendering of wikitext written for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from nerforge.functions import wikitext as W

P = "http://pt.dbpedia.org/resource/"


def one(spark, col_fn, text):
    df = spark.createDataFrame([(text,)], "body string")
    return df.select(col_fn(F.col("body")).alias("v")).first().v


def test_strip_templates_non_nesting(spark):
    assert one(spark, W.strip_templates, "a{{x{{y}}z}}b") == "az}}b"
    assert one(spark, W.strip_templates, "a{{b{{c") == "ab{{c"
    assert one(spark, W.strip_templates, "p{{t|x}}q{{u}}r") == "pqr"
    assert one(spark, W.strip_templates, "sem modelos") == "sem modelos"


def test_mention_links(spark):
    body = ("O [[Brasil]] e a [[república|República]] de [[rio de Janeiro]]s, "
            "[[Portugal#História|o reino]], [[Nova_York]], [[Brasil]] de novo. "
            "{{Info|[[Escondido]]}} <ref>[[Citado]]</ref> <!-- [[Comentado]] --> "
            "[[Ficheiro:x.jpg|[[Legenda]]]] [[Categoria:Países]]\n== [[Título]] ==\n")
    got = [(m.form, m.entity) for m in one(spark, W.mention_links, body)]
    assert got == [("Brasil", P + "Brasil"), ("República", P + "República"),
                   ("rio de Janeiros", P + "Rio_de_Janeiro"), ("o reino", P + "Portugal"),
                   ("Nova_York", P + "Nova_York")]


def test_render_markers_and_cleanup(spark):
    body = ("'''Lisboa''' é a capital de [[Portugal]].<ref>fonte</ref>\r\n"
            "== História ==\n* Fundada por [[fenícios|Fenícios]]\n{{Caixa|x}}<math>x^2</math>")
    text = one(spark, W.render, body)
    assert text == "Lisboa é a capital de {[Portugal|" + P + "Portugal]} . Fundada por {[Fenícios|" + P + \
        "Fenícios]} math expression"


def test_unlink(spark):
    assert one(spark, W.unlink, "a {[Nova York|" + P + "Nova_York]} b") == "a Nova York b"


def test_links_inside_deep_templates_are_no_mentions(spark):
    body = "a " + "{{x|" * 20 + "[[Fundo]]" + " [[Meio]] }}" * 20 + "[[Fora]] b"
    assert [m.form for m in one(spark, W.mention_links, body)] == ["Fora"]
    assert one(spark, W.render, "a " + "{{x " * 9 + "}}" * 9 + "b") == "a b"


def test_captions_may_hold_single_brackets(spark):
    body = "[[Ficheiro:a.jpg|thumb|ver [http://x.y z] e [[Legenda]]]] [[Categoria:C|[x]]] [[Dentro]]"
    assert [m.form for m in one(spark, W.mention_links, body)] == ["Dentro"]


def test_render_keeps_prose(spark):
    assert one(spark, W.render, "As [[nebulosa|nebulosa]]s. Gol!! Viva&nbsp;a &amp; b || c") == \
        "As {[nebulosa|" + P + "Nebulosa]}s . Gol!! Viva a & b || c"
    table = '{| class="t"\n! align="center" | Nome !! style="x:y" | Ano\n|-\n| align=center | 5 || [[A|b]] || c\n|}\nfim'
    assert one(spark, W.render, table) == "Nome Ano 5 {[b|" + P + "A]} c fim"


def test_late_redirects_are_recognised(spark):
    from nerforge.operators.articles import drop_empty, render_articles
    bodies = ["<!-- x -->#REDIRECT [[Alvo]]", "\n#Redirect [[Alvo]]", "<!-- x -->", "# um\n# dois"]
    articles = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "iri string, body string")
    assert [(r.iri, r.text) for r in drop_empty(render_articles(articles)).collect()] == [("3", "um dois")]


def test_a_body_is_cleaned_once_for_its_links(spark):
    plan = spark.createDataFrame([("[[a]]",)], "body string").select(W.mention_links(F.col("body")).alias("v"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("<!--") == 1


def test_rendering_takes_one_pass_outside_the_jvm(spark):
    df = spark.createDataFrame([("a [[b]]",)], "body string").select(W.render(F.col("body")).alias("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "regexp_replace" not in plan


def test_render_knows_all_line_ends_and_unusual_links(spark):
    body = "= T =\r\n{|\r\n|-\r\n| x=y | a || b\r\n|}\n*: c [[ d|]] [[|e]] [[f% g?#h|i|''j'']]k {{l{{m}}n}} [http://x y] &lt;o"
    assert one(spark, W.render, body) == "a b c e {[i" + W.PIPE + "j|" + P + "F%25_g%3F]}k y <o"
    assert one(spark, W.render, None) == ""


def test_markers_are_searched_once_and_distinct(spark):
    text = f"{{[a|{P}A]}} {{[b|{P}B]}} {{[a|{P}A]}} {{[a|{P}B]}}"
    assert [tuple(m) for m in one(spark, W.markers, text)] == [("a", P + "A"), ("b", P + "B"), ("a", P + "B")]
    plan = spark.createDataFrame([(text,)], "body string").select(W.markers(F.col("body")).alias("v"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("regexp_extract_all") == 1
