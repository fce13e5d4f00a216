"""Mentions: link texts and targets, typed by the dictionary, grouped per article and
written back into the text as typed markers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nerforge.functions.tokens import typed_marker
from nerforge.functions.wikitext import markers, mention_links, unlink


def extract_mentions(articles: DataFrame, language: str = "pt", keep=()) -> DataFrame:
    """(iri, form, entity): per article row, the distinct link texts and targets of its
    wikitext outside templates, references, comments, headings and media links.

    Repeated article rows repeat their rows. ``keep`` names extra columns to carry.
    """
    return articles.select("iri", *keep, F.inline(mention_links(F.col("body"), language)))


def rendered_mentions(rendered: DataFrame, keep=()) -> DataFrame:
    """(iri, form, entity) from the link markers of rendered text, distinct per row.

    A column ``code_links`` (see ``render_articles``) adds the links that the text no longer shows.
    """
    found = markers(F.col("text"))
    if "code_links" in rendered.columns:
        found = F.array_union(found, F.col("code_links"))
    return rendered.select("iri", *keep, F.inline(found))


def type_mentions(mentions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each mention joined to every dictionary row of its entity; untyped mentions drop out.

    Popular entities are mentioned by most articles; adaptive execution splits them.
    """
    return mentions.join(dictionary.select("entity", "entity_class"), "entity").select(*mentions.columns, "entity_class")


def _precedence(c):
    # Longest class name first, then class name, then form, then entity.
    return F.struct((-F.length(c["entity_class"])).alias("k"), c["entity_class"].alias("entity_class"),
                    c["form"].alias("form"), c["entity"].alias("entity"))


def group_replacements(typed: DataFrame) -> DataFrame:
    """(iri, replacements): every typed mention of an article, repeats included, ordered
    by descending class-name length, then class, form and entity.

    So Organisation precedes Person precedes Place. Groups are bounded by one article.
    """
    grouped = typed.groupBy("iri").agg(F.sort_array(F.collect_list(_precedence(F.struct(
        "form", "entity", "entity_class")))).alias("_r"))
    return grouped.select("iri", F.transform("_r", lambda r: F.struct(
        r["form"].alias("form"), r["entity"].alias("entity"),
        r["entity_class"].alias("entity_class"))).alias("replacements"))


def replacement_lookup(typed: DataFrame) -> DataFrame:
    """(iri, lookup): per article, map<link marker, typed marker>.

    Applying the ordered replacement list one by one rewrites every occurrence of a
    marker with its first replacement in list order; later replacements of the same
    marker find nothing left. So the map takes, per (form, entity), the replacement of
    least precedence. Both aggregations run on one hash partitioning by iri: the
    per-marker minimum is partial-aggregated map-side, then each article's map is built
    once, so rewriting a text costs one lookup per marker, not one pass per replacement.
    """
    firsts = (typed.repartition("iri")
              .groupBy("iri", "form", "entity")
              .agg(F.min(_precedence(F.struct("form", "entity", "entity_class"))).alias("p")))
    entry = F.struct(F.concat(F.lit("{["), F.col("form"), F.lit("|"), F.col("entity"), F.lit("]}")),
                     typed_marker(F.col("form"), F.col("p.entity_class")))
    return firsts.groupBy("iri").agg(F.map_from_entries(F.collect_list(entry)).alias("lookup"))


MARKER_WRAP = r"\{\[.+?\|.+?\]\}"


def annotate_articles(rendered: DataFrame, typed: DataFrame) -> DataFrame:
    """Rewrite link markers of typed mentions into typed markers ``<[form|Class]>``.

    An inner join on iri: articles without typed mentions vanish. ``typed`` holds the
    typed mentions of the rendered text; each marker is looked up once in its article's
    map (see ``replacement_lookup``).
    """
    joined = rendered.join(replacement_lookup(typed), "iri", "inner")
    wrapped = F.regexp_replace(F.replace(F.col("text"), F.lit("\x01"), F.lit("")),
                               MARKER_WRAP, "\x01$0\x01")
    pieces = F.split(wrapped, "\x01")
    annotated = F.array_join(F.transform(pieces, lambda p, i: F.when(
        i % 2 == 1, F.coalesce(F.try_element_at(F.col("lookup"), p), p)).otherwise(p)), "")
    extra = [c for c in rendered.columns if c not in ("iri", "text", "code_links")]
    return joined.select("iri", *extra, annotated.alias("text"))


def unlink_remaining(articles: DataFrame) -> DataFrame:
    """Reduce every leftover link marker to its form."""
    return articles.withColumn("text", unlink(F.col("text")))
