"""Infoboxes: the structured facts of articles, and classes learnt from which templates they use."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nerforge.functions.brackets import INFOBOX_PREFIX, infoboxes

BOX = "page_id long, iri string, box int, template string, facts array<struct<parameter:string,value:string>>"


def article_infoboxes(articles: DataFrame) -> DataFrame:
    """(page_id, iri, box, template, facts): every infobox of the articles, numbered from 1 within its page.

    Stored copies of a page count once. Only pages that name an infobox template leave the JVM.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"page_id": page, "iri": iri, "box": k, "template": template, "facts": [{"parameter": p, "value": v} for p, v in facts]}
                    for page, iri, body in zip(*(batch.column(c).to_pylist() for c in ("page_id", "iri", "body")), strict=True)
                    for k, (template, facts) in enumerate(infoboxes(body), 1)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("iri", pa.string()), ("box", pa.int32()), ("template", pa.string()),
                        ("facts", pa.list_(pa.struct([("parameter", pa.string()), ("value", pa.string())])))])
    holding = articles.filter(F.col("body").contains(INFOBOX_PREFIX)).select("page_id", "iri", "body").dropDuplicates(["page_id"])
    return holding.mapInArrow(read, BOX)


def infobox_facts(boxes: DataFrame) -> DataFrame:
    """(page_id, iri, box, template, parameter, value): one row per parameter with a value."""
    return boxes.select("page_id", "iri", "box", "template", F.inline("facts"))


def _template_classes(boxes: DataFrame, dictionary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(entity, template, classes) for each article and template, and (template, entity_class) for what templates stand for.

    A template stands for a class that more than half of the articles with it have. Articles
    count once, whatever the copies of their pages, of dictionary rows or of a template within them.
    """
    used = boxes.select(F.col("iri").alias("entity"), "template").distinct()
    classes = dictionary.groupBy("entity").agg(F.collect_set("entity_class").alias("classes"))
    typed = used.join(classes, "entity", "left")
    holders = typed.groupBy("template").agg(F.count(F.lit(1)).alias("articles"))
    stands = (typed.select("template", F.explode("classes").alias("entity_class")).groupBy("template", "entity_class").agg(F.count(F.lit(1)).alias("n"))
              .join(holders, "template").filter(2 * F.col("n") > F.col("articles")).select("template", "entity_class"))
    return typed, stands


def classes_from_infoboxes(boxes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(entity, entity_class) for articles without any class, from the infobox templates that they use.

    An article gets what all its templates stand for: the classes that more than half of the
    articles with such a template have.
    """
    typed, stands = _template_classes(boxes, dictionary)
    return typed.filter("classes IS NULL").join(stands, "template").select("entity", "entity_class").distinct()


def infobox_conflicts(boxes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(entity, template, implied, classes): articles whose infobox stands for none of their classes.

    implied holds what the template stands for, classes what the dictionary says. Either the
    article uses the wrong template or the dictionary types it wrongly.
    """
    typed, stands = _template_classes(boxes, dictionary)
    implied = stands.groupBy("template").agg(F.array_sort(F.collect_set("entity_class")).alias("implied"))
    return (typed.filter("classes IS NOT NULL").join(implied, "template").filter(~F.arrays_overlap("implied", "classes"))
            .select("entity", "template", "implied", F.array_sort("classes").alias("classes")))
