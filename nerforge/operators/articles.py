"""Article preparation: redirect filtering, IRI keying, template stripping and rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nerforge.functions.iri import title_to_iri
from nerforge.functions.wikitext import code_links, render, strip_templates

# Body prefixes that mark a redirect page, compared case-sensitively on the stored text.
REDIRECT_PREFIXES = ["#REDIRECT", "#Redirect"]


def is_redirect(body, prefixes=REDIRECT_PREFIXES):
    cond = F.lit(False)
    for prefix in prefixes:
        cond = cond | body.startswith(prefix)
    return cond


def drop_redirects(pages: DataFrame, prefixes=REDIRECT_PREFIXES) -> DataFrame:
    """Rows with a body that does not start with a redirect prefix; null bodies go too.

    The comparison is exact: '#redirect', ' #REDIRECT' and '#REDIRECIONAMENTO' pass.
    """
    return pages.filter(F.col("body").isNotNull() & ~is_redirect(F.col("body"), prefixes))


def key_articles(articles: DataFrame, language: str = "pt", keep=()) -> DataFrame:
    """(iri, body) with iri the resource IRI of the title; ``keep`` names extra columns."""
    return articles.select(title_to_iri(F.col("title"), language).alias("iri"), "body", *keep)


def strip_article_templates(pages: DataFrame) -> DataFrame:
    """(page_id, title, text) with template spans removed from every non-null body."""
    return (pages.filter(F.col("body").isNotNull())
            .select("page_id", "title", strip_templates(F.col("body")).alias("text")))


def render_articles(articles: DataFrame, language: str = "pt", keep_code_links: bool = False) -> DataFrame:
    """(iri, text): wikitext cleaned to prose with ``{[form|IRI]}`` link markers.

    The rendered text is produced through ``explode(array(...))`` so that a later filter
    on it is not rewritten into the scan below a semi-join, which would render every
    article twice. ``keep_code_links`` adds a column ``code_links`` with the mentions inside
    source and math blocks, of which the text keeps only a phrase.
    """
    if keep_code_links:
        articles = articles.withColumn("code_links", code_links(F.col("body"), language))
    extra = [c for c in articles.columns if c not in ("iri", "body")]
    return articles.select("iri", *extra, F.explode(F.array(render(F.col("body"), language))).alias("text"))


def drop_empty(rendered: DataFrame, prefixes=REDIRECT_PREFIXES) -> DataFrame:
    """Rendered rows whose text is non-empty and does not still start with a redirect prefix."""
    return rendered.filter((F.col("text") != "") & ~is_redirect(F.col("text"), prefixes))


def duplicate_page_rows(pages: DataFrame) -> DataFrame:
    """page_ids stored more than once: row count and whether all copies agree in every column."""
    cols = [c for c in pages.columns if c != "page_id"]
    # A struct is never null itself, and distinct structs compare null fields as equal.
    key = F.struct(*[F.col(c) for c in cols])
    return (pages.groupBy("page_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(key).alias("_versions"))
            .filter(F.col("copies") >= 2)
            .select("page_id", "copies", (F.col("_versions") == 1).alias("identical")))


def title_iri_collisions(pages: DataFrame, language: str = "pt") -> DataFrame:
    """IRIs reached by two or more distinct titles: sorted titles and distinct page count."""
    keyed = pages.select(title_to_iri(F.col("title"), language).alias("iri"), "title", "page_id")
    return (keyed.groupBy("iri")
            .agg(F.array_sort(F.collect_set("title")).alias("titles"),
                 F.count_distinct("page_id").alias("pages"))
            .filter(F.size("titles") >= 2))


REDIRECT_LIKE = r"^\s*(?i:#redirect|#redirecionamento)"


def redirect_prefix_audit(pages: DataFrame) -> DataFrame:
    """Pages that look like redirects (any case, leading blanks) but pass the exact-prefix filter.

    prefix is the stored body before its first '[[', trailing white space removed.
    """
    looks = F.col("body").rlike(REDIRECT_LIKE)
    passes = ~is_redirect(F.col("body"))
    prefix = F.regexp_replace(F.substring_index(F.col("body"), "[[", 1), r"\s+$", "")
    return (pages.filter(F.col("body").isNotNull() & looks & passes)
            .select("page_id", "title", prefix.alias("prefix"))
            .dropDuplicates(["page_id"]))
