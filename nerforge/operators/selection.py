"""Page selection over the link graph: which articles are worth rendering.

A page is selected when it links to at least one dictionary entity and has a
primary-topic row. The link dump is the largest input and a few targets hold a large
share of it, so it is reduced to distinct (page, target) pairs before any join, and the
joins stay plain ones, whose large partitions adaptive execution splits by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIMARY_TOPIC_MARK = "isPrimaryTopicOf"


def primary_topics(topics: DataFrame) -> DataFrame:
    """(iri, page_url) of topic triples whose raw line contains 'isPrimaryTopicOf' anywhere.

    ``topics`` must carry the raw ``line`` (``parse_triples(..., keep_line=True)``).
    """
    return (topics.filter(F.col("line").contains(PRIMARY_TOPIC_MARK))
            .select(F.col("subject").alias("iri"), F.col("object").alias("page_url")))


def link_pairs(links: DataFrame) -> DataFrame:
    """Distinct (iri, target) pairs of the link dump; map-side combining absorbs repeats."""
    return links.select(F.col("subject").alias("iri"), F.col("object").alias("target")).distinct()


def linked_classes(links: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct (iri, entity_class): the classes of the dictionary entities each page links to."""
    classes = dictionary.select(F.col("entity").alias("target"), "entity_class").distinct()
    return link_pairs(links).join(classes, "target").select("iri", "entity_class").distinct()


def linking_pages(links: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct pages that link to at least one dictionary entity.

    The dictionary isn't reduced first: a semi-join doesn't mind repeats, and an aggregate in
    front of it would keep adaptive execution from splitting popular targets.
    """
    entities = dictionary.select(F.col("entity").alias("target"))
    return link_pairs(links).join(entities, "target", "left_semi").select("iri").distinct()


def selected_pages(pages: DataFrame, topics: DataFrame) -> DataFrame:
    """Distinct IRIs among ``pages`` (an ``iri`` column) that also have a primary-topic row."""
    return (pages.select("iri").join(topics.select("iri"), "iri", "left_semi").distinct())


def select_articles(articles: DataFrame, pages: DataFrame | None) -> DataFrame:
    """Articles whose ``iri`` is a selected page; all articles when ``pages`` is None.

    A semi-join: each article row appears at most once, repeats of the article stay.
    """
    if pages is None:
        return articles
    return articles.join(pages.select("iri"), "iri", "left_semi")
