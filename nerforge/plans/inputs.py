"""Loading the input tables of a corpus run from one folder.

The folder holds one parquet table per input: ``wiki_pages`` (the page dump),
``page_edits`` (the edit feed) and the four RDF dumps as (line_no, line) tables:
``type_lines`` (instance types), ``redirect_lines`` (transitive redirects),
``link_lines`` (page links) and ``topic_lines`` (wikipedia links).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nerforge.sources.pages import read_edits, read_pages
from nerforge.sources.triples import parse_triples, read_lines

DUMPS = ["type_lines", "redirect_lines", "link_lines", "topic_lines"]


def spread(df: DataFrame) -> DataFrame:
    """The rows dealt to as many tasks as the session setting ``nerforge.input.partitions`` says; as scanned without it.

    Parsing dump lines and rendering wikitext cost far more CPU than moving the rows. The
    setting helps where a table is stored as a few large row groups, one scan task each.
    """
    parts = df.sparkSession.conf.get("nerforge.input.partitions", None)
    return df.repartition(int(parts)) if parts else df


@dataclass
class Inputs:
    spark: SparkSession
    folder: str
    language: str = "pt"

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def lines(self, dump: str) -> DataFrame:
        return spread(read_lines(self.spark, self.path(dump)))

    def triples(self, dump: str, keep_line: bool = False) -> DataFrame:
        return parse_triples(self.lines(dump), keep_line=keep_line)

    def pages(self) -> DataFrame:
        return spread(read_pages(self.spark, self.path("wiki_pages")))

    def edits(self) -> DataFrame:
        return read_edits(self.spark, self.path("page_edits"))

    @property
    def types(self) -> DataFrame:
        return self.triples("type_lines")

    @property
    def redirects(self) -> DataFrame:
        return self.triples("redirect_lines")

    @property
    def links(self) -> DataFrame:
        return self.triples("link_lines")

    @property
    def topics(self) -> DataFrame:
        return self.triples("topic_lines", keep_line=True)
