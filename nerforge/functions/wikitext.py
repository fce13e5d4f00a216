"""Wikitext cleaning and link parsing as Spark column expressions.

All but ``render`` are chains of built-in regex, string and higher-order array functions,
which run inside the JVM and need no Python worker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from nerforge.functions.iri import capitalise_first, resource_prefix, title_to_iri

SENTINEL = "\x01"
# Private characters that stand for a pipe within a link's text and for the braces of a tagged span, until the text is final.
PIPE, SPAN_START, SPAN_END = "\x02", "\x03", "\x04"
PRIVATE = SENTINEL + PIPE + SPAN_START + SPAN_END

# Patterns (Java regex). Possessive quantifiers keep repetition iterative on very long pages.
COMMENT = r"(?s)<!--.*?(?:-->|\z)"
REF_SELF_CLOSING = r"<ref\b[^>]*/>"
REF_BLOCK = r"(?s)<ref\b[^>]*>.*?</ref\s*>"
SOURCE_BLOCK = r"(?s)<source\b[^>]*>.*?</source\s*>"
MATH_BLOCK = r"(?s)<math\b[^>]*>.*?</math\s*>"
TEMPLATE_INNERMOST = r"\{\{[^{}]*+\}\}"
# Non-nesting template rule: each '{{' up to the next '}}'; an unclosed opener alone.
TEMPLATE_FLAT = r"(?s)\{\{(?:.*?\}\}|(.*))"
# Namespaces whose links are media or categorisation rather than mentions.
MEDIA_NAMESPACES = ["File", "Ficheiro", "Imagem", "Categoria"]
MEDIA_LINK = (r"\[\[(?:" + "|".join(MEDIA_NAMESPACES) + r"):"
              r"(?:[^\[\]]++|\[\[[^\[\]]*+\]\]|\[[^\[\]]*+\]|\[(?!\[)|\](?!\]))*+\]\]")
HEADING_LINE = r"(?m)^=[^\n]*=[ \t\r]*$"
LINK = r"\[\[([^\[\]]*+)\]\](\p{L}*+)"
QUOTE_RUN = r"'{2,}"
EDGE_SPACE = r"^\s+|\s+$"

TEMPLATE_EDGE = r"\{\{|\}\}"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it.

    Within lambda functions Spark computes an expression anew at each place that names it.
    """
    return F.transform(F.array(value), use)[0]


def strip_templates(text: Column) -> Column:
    """Remove ``{{...}}`` spans left to right with no regard to nesting.

    ``a{{x{{y}}z}}b`` gives ``az}}b`` and ``a{{b{{c`` gives ``ab{{c``.
    """
    return F.regexp_replace(text, TEMPLATE_FLAT, "$1")


def template_depth(text: Column) -> Column:
    """How deep templates are nested in a text: 0 without any."""
    def step(state, edge):
        now = F.when(edge == "{{", state["now"] + 1).otherwise(F.greatest(state["now"] - 1, F.lit(0)))
        return F.struct(now.alias("now"), F.greatest(state["most"], now).alias("most"))

    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))
    return F.aggregate(F.regexp_extract_all(text, F.lit(TEMPLATE_EDGE), 0), start, step, lambda state: state["most"])


def strip_nested_templates(text: Column) -> Column:
    """Remove templates innermost first, once for each level of the text, then anything left with the flat rule."""
    stripped = once(text, lambda t: F.aggregate(
        F.array_repeat(F.lit(0), template_depth(t)), t, lambda rest, _: F.regexp_replace(rest, TEMPLATE_INNERMOST, "")))
    return strip_templates(stripped)


def strip_private(text: Column) -> Column:
    """Remove the characters that the functions of this package use as marks."""
    return F.regexp_replace(text, f"[{PRIVATE}]", "")


def final_text(text: Column) -> Column:
    """Write private marks as the characters that they stand for."""
    return F.translate(text, PIPE + SPAN_START + SPAN_END, "|{}")


def strip_non_prose(body: Column, media: bool = True) -> Column:
    """Remove everything that holds no mention: comments, references, templates,
    heading lines and (unless ``media`` is false) media and category links."""
    text = strip_private(body)
    text = F.regexp_replace(text, COMMENT, "")
    text = F.regexp_replace(text, REF_SELF_CLOSING, "")
    text = F.regexp_replace(text, REF_BLOCK, "")
    text = strip_nested_templates(text)
    if media:
        text = F.regexp_replace(text, MEDIA_LINK, "")
    return F.regexp_replace(text, HEADING_LINE, "")


def trim_space(c: Column) -> Column:
    return F.regexp_replace(c, EDGE_SPACE, "")


def parse_link(content: Column, trail: Column) -> Column:
    """struct<form, target, entity> of one ``[[content]]trail`` link.

    target: the text before '|' and '#', trimmed, first letter upper-cased.
    form: the label after the first '|' with quote markup removed, or else the written
    target plus the letters directly following the link; trimmed.
    """
    has_label = F.instr(content, "|") > 0
    written = F.substring_index(content, "|", 1)
    label = F.substring(content, F.instr(content, "|") + 1, 2147483647)
    target = once(trim_space(F.substring_index(written, "#", 1)), capitalise_first)
    form = trim_space(F.when(has_label, F.regexp_replace(label, QUOTE_RUN, ""))
                      .otherwise(F.concat(written, trail)))
    return F.struct(form.alias("form"), target.alias("target"))


def links(text: Column, language: str = "pt") -> Column:
    """Distinct (form, entity) structs of the links in already cleaned text, in first-seen order."""
    pairs = once(text, lambda cleaned: F.arrays_zip(F.regexp_extract_all(cleaned, F.lit(LINK), 1).alias("c"),
                                                    F.regexp_extract_all(cleaned, F.lit(LINK), 2).alias("t")))
    parsed = F.transform(pairs, lambda p: parse_link(p["c"], p["t"]))
    kept = F.filter(parsed, lambda p: (p["form"] != "") & (p["target"] != ""))
    return F.array_distinct(F.transform(
        kept, lambda p: F.struct(p["form"].alias("form"), title_to_iri(p["target"], language).alias("entity"))))


def mention_links(body: Column, language: str = "pt") -> Column:
    """Distinct (form, entity) links of a wikitext body outside templates, references,
    comments, headings and media or category links."""
    return links(strip_non_prose(body), language)


MEDIA_LINK_TARGET = r"\[\[((?:" + "|".join(MEDIA_NAMESPACES) + r"):[^\[\]|]*+)\|"


def link_targets(body: Column, language: str = "pt") -> Column:
    """Distinct IRIs of every link target in a body outside templates, references,
    comments and headings, media and category links included."""
    text = strip_non_prose(body, media=False)
    plain = F.transform(F.regexp_extract_all(text, F.lit(LINK), 1),
                        lambda c: F.substring_index(F.substring_index(c, "|", 1), "#", 1))
    media = F.regexp_extract_all(text, F.lit(MEDIA_LINK_TARGET), 1)
    targets = F.transform(F.concat(plain, media), lambda t: capitalise_first(trim_space(t)))
    return F.array_distinct(F.transform(F.filter(targets, lambda t: t != ""),
                                        lambda t: title_to_iri(t, language)))


# A link in rendered text.
MARKER = r"\{\[(.+?)\|(.+?)\]\}"


def render(body: Column, language: str = "pt") -> Column:
    """Clean wikitext to one line of prose with link markers.

    Comments, references, templates, media and category links and headings go; source
    and math blocks become the phrases ``Source code.`` and ``math expression``; table and
    list syntax is flattened; quote markup and HTML tags are removed; each mention link
    becomes ``{[form|IRI]}``; white space is collapsed and the ends trimmed. Texts pass through
    Python in Arrow batches, where some twenty replacements cost far less than in the JVM.
    """
    from nerforge.functions.prose import prose
    return F.arrow_udf(prose, "string")(body, F.lit(resource_prefix(language)), F.lit("math expression"))


def code_links(body: Column, language: str = "pt") -> Column:
    """Distinct (form, entity) mention links inside source and math blocks, which ``render`` replaces by a phrase."""
    blocks = F.concat(*[F.array_join(F.regexp_extract_all(F.regexp_replace(body, COMMENT, ""), F.lit(block), 0), "\n") for block in (SOURCE_BLOCK, MATH_BLOCK)])
    found = F.transform(mention_links(blocks, language), lambda p: F.struct(F.translate(p["form"], "|", PIPE).alias("form"), p["entity"].alias("entity")))
    return F.when(body.contains("<source") | body.contains("<math"), found).otherwise(F.array().cast("array<struct<form:string,entity:string>>"))


def unlink(text: Column) -> Column:
    """Reduce every link marker ``{[form|IRI]}`` to its form."""
    return F.regexp_replace(text, MARKER, "$1")


def markers(text: Column) -> Column:
    """(form, entity) structs of the link markers in rendered text, distinct, first seen first."""
    def parts(marker: Column) -> Column:
        pipe = F.locate("|", marker, 4)
        return F.struct(F.substring(marker, F.lit(3), pipe - 3).alias("form"), F.substring(marker, pipe + 1, F.length(marker) - pipe - 2).alias("entity"))

    # Whole markers are compared, since distinct structs take a comparison of each pair.
    return F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(MARKER), 0)), parts)
