"""The corpus job: from the page dump and four RDF dumps to tagged sentences.

    dictionary  = typed entities  U  redirect aliases with their targets' classes
    selection   = pages linking a dictionary entity  n  pages with a primary topic
    articles    = page dump - redirects, keyed by IRI, semi-joined to the selection
    rendered    = articles cleaned to prose with link markers (staged once)
    typed       = markers of the rendered text  x  dictionary
    annotated   = rendered  x  per-article replacement lists, unlinked, tagged
    corpus      = the last (or every) sentence with a tagged span

Shuffles: the dictionary join, the link joins of the selection, the selection
semi-join (which also partitions the articles by IRI), the typing join, the
per-article grouping and the annotation join. Sentence work is narrow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nerforge.operators.articles import drop_empty, drop_redirects, key_articles, render_articles
from nerforge.operators.entities import DEFAULT_CLASSES, build_dictionary
from nerforge.operators.mentions import (annotate_articles, rendered_mentions, type_mentions,
                                         unlink_remaining)
from nerforge.operators.selection import (linking_pages, primary_topics, select_articles,
                                          selected_pages)
from nerforge.operators.sentences import select_sentences, tag_articles
from nerforge.session import stage
from nerforge.sources.pages import read_sequence_dump
from nerforge.sources.sinks import write_corpus
from nerforge.sources.triples import parse_triples, read_text_lines


@dataclass
class CorpusParts:
    dictionary: DataFrame
    pages: DataFrame | None
    articles: DataFrame
    rendered: DataFrame
    typed: DataFrame
    annotated: DataFrame
    corpus: DataFrame


def selection(types: DataFrame, redirects: DataFrame, links: DataFrame, topics: DataFrame,
              classes=DEFAULT_CLASSES, dictionary: DataFrame | None = None) -> DataFrame:
    """Selected page IRIs: link to a dictionary entity and have a primary-topic row."""
    dictionary = build_dictionary(types, redirects, classes) if dictionary is None else dictionary
    return selected_pages(linking_pages(links, dictionary), primary_topics(topics))


def corpus_parts(pages: DataFrame, types: DataFrame, redirects: DataFrame,
                 links: DataFrame | None, topics: DataFrame | None, language: str = "pt",
                 filter_references: bool = True, keep: str = "last", classes=DEFAULT_CLASSES,
                 staged: bool = True) -> CorpusParts:
    """Every intermediate table of the corpus job; see ``build_corpus``."""
    dictionary = build_dictionary(types, redirects, classes)
    selected = (selection(types, redirects, links, topics, classes, dictionary)
                if filter_references else None)
    articles = select_articles(key_articles(drop_redirects(pages.select("page_id", "title", "body")),
                                            language, keep=("page_id",)), selected)
    rendered = render_articles(articles, language, keep_code_links=True)
    if staged:
        rendered = stage(rendered, "rendered")
    rendered = drop_empty(rendered)
    typed = type_mentions(rendered_mentions(rendered), dictionary)
    annotated = unlink_remaining(annotate_articles(rendered, typed))
    corpus = select_sentences(tag_articles(annotated), keep)
    return CorpusParts(dictionary, selected, articles, rendered, typed, annotated, corpus)


def build_corpus(pages: DataFrame, types: DataFrame, redirects: DataFrame,
                 links: DataFrame | None = None, topics: DataFrame | None = None,
                 language: str = "pt", filter_references: bool = True, keep: str = "last",
                 classes=DEFAULT_CLASSES, staged: bool = True) -> DataFrame:
    """(iri, page_id, sentence_no, sentence) of the tagged corpus.

    ``filter_references`` selects articles through the link graph first; without it,
    ``links`` and ``topics`` are not read. ``keep='last'`` gives one row per annotated
    article row (sentence '' when no sentence holds a span), ``keep='all'`` one row per
    entity sentence. ``staged`` writes the rendered articles once to the shared folder,
    since both the mention typing and the annotation read them.
    """
    return corpus_parts(pages, types, redirects, links, topics, language, filter_references,
                        keep, classes, staged).corpus


#: Names of the four RDF dumps as they are published, by what they hold.
DUMP_FILES = {"types": "instance_types_{}.ttl", "redirects": "redirects_transitive_{}.ttl", "links": "page_links_{}.ttl",
              "topics": "wikipedia_links_{}.ttl"}


def write_corpus_from_files(spark: SparkSession, language: str, articles: str, triples: str, out: str,
                            filter_references: bool = True) -> str:
    """Run the corpus job on dump files and write its text; returns the folder of the text.

    ``articles`` is a folder of SequenceFiles ``part*`` of (title, wikitext) and ``triples`` one
    of RDF dumps as text. The corpus has one line per article, under ``<language>-sentences``.
    """
    pages = read_sequence_dump(spark, f"{articles.rstrip('/')}/part*").select(F.lit(None).cast("long").alias("page_id"), "title", "body")
    dump = {name: parse_triples(read_text_lines(spark, f"{triples.rstrip('/')}/{file.format(language)}"), keep_line=name == "topics")
            for name, file in DUMP_FILES.items()}
    return write_corpus(build_corpus(pages, **dump, language=language, filter_references=filter_references), out, language)


def changed_page_ids(edits: DataFrame) -> DataFrame:
    """Distinct page_ids the edit feed touches (edits, creates and deletes)."""
    return edits.select("page_id").distinct()


def refresh_corpus(corpus: DataFrame, pages: DataFrame, edits: DataFrame, types: DataFrame,
                   redirects: DataFrame, links: DataFrame | None, topics: DataFrame | None,
                   language: str = "pt", filter_references: bool = True, keep: str = "last",
                   classes=DEFAULT_CLASSES) -> DataFrame:
    """The corpus after the edit feed, rebuilding only the pages the feed changed.

    Rows of changed pages leave ``corpus`` (an anti-join on page_id, so deleted pages
    go); the latest version of each changed page, deletes removed, runs through the
    whole corpus job; the two parts are unioned. The rendering, the costly step, runs
    only over changed pages. ``corpus`` must carry page_id and stem from one row per
    page_id, as the page table after merging does.
    """
    from nerforge.operators.edits import merge_page_edits

    changed = changed_page_ids(edits)
    kept = corpus.join(changed, "page_id", "left_anti")
    touched = merge_page_edits(pages.join(changed, "page_id", "left_semi"), edits)
    rebuilt = build_corpus(touched, types, redirects, links, topics, language, filter_references,
                           keep, classes)
    return kept.unionByName(rebuilt.select(*corpus.columns))
