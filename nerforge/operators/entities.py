"""The entity dictionary: typed entities from the instance-type dump, redirect aliases,
and the analyses built on them (redirect chains, closure dictionary, multi-class entities).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nerforge.session import stage

# The classes a corpus is labelled with, by default.
DEFAULT_CLASSES = ["Person", "Organisation", "Place"]


def typed_entities(types: DataFrame, classes=DEFAULT_CLASSES) -> DataFrame:
    """(entity, entity_class) for type triples whose object contains 'dbpedia' and whose
    class (the text after the object's last '/') is one of ``classes``.

    No subclass reasoning: an entity typed only 'Athlete' is not a Person. Repeated
    triples give repeated rows.
    """
    entity_class = F.regexp_extract("object", r"^.+/(.+)$", 1)
    return (types.filter(F.col("object").contains("dbpedia"))
            .select(F.col("subject").alias("entity"), entity_class.alias("entity_class"))
            .filter(F.col("entity_class").isin(list(classes))))


def redirect_edges(redirects: DataFrame) -> DataFrame:
    """(alias, target) pairs of the redirect dump."""
    return redirects.select(F.col("subject").alias("alias"), F.col("object").alias("target"))


def typed_aliases(redirects: DataFrame, entities: DataFrame) -> DataFrame:
    """Each redirect alias with the classes of its target, one hop; repeats multiply."""
    edges = redirect_edges(redirects)
    return (edges.join(entities.withColumnRenamed("entity", "target"), "target", "inner")
            .select(F.col("alias").alias("entity"), "entity_class"))


def entity_dictionary(entities: DataFrame, aliases: DataFrame) -> DataFrame:
    """Bag union of typed entities and typed aliases; an alias keeps its own IRI."""
    return entities.unionByName(aliases)


def build_dictionary(types: DataFrame, redirects: DataFrame, classes=DEFAULT_CLASSES) -> DataFrame:
    entities = typed_entities(types, classes)
    return entity_dictionary(entities, typed_aliases(redirects, entities))


def follow_single_targets(edges: DataFrame) -> DataFrame:
    """(alias, target, hops, loop) for aliases with one target: where the chain of such aliases leads.

    Every round joins the pointers to themselves, which doubles their reach, so a chain of n
    edges takes log2(n) rounds. Pointers that no round can settle run into a cycle (loop).
    """
    single = edges.groupBy("alias").agg(F.min("target").alias("target"), F.count(F.lit(1)).alias("n")).filter("n = 1")
    inner = single.select(F.col("alias").alias("target"), F.lit(True).alias("loop"))
    pointers = single.select("alias", "target", F.lit(1).alias("hops")).join(inner, "target", "left")
    pointers = stage(pointers.select("alias", "target", "hops", F.coalesce("loop", F.lit(False)).alias("loop")), "redirects")
    left, before = pointers.filter("loop").count(), None
    while left and left != before:
        onward = pointers.select(F.col("alias").alias("target"), F.col("target").alias("_to"), F.col("hops").alias("_more"), F.col("loop").alias("_loop"))
        moved = pointers.filter("loop").join(onward, "target").select(
            "alias", F.col("_to").alias("target"), (F.col("hops") + F.col("_more")).alias("hops"), F.col("_loop").alias("loop"))
        pointers = stage(pointers.filter("NOT loop").unionByName(moved), "redirects")
        left, before = pointers.filter("loop").count(), left
    return pointers


def resolve_redirect_chains(redirects: DataFrame) -> DataFrame:
    """Follow redirect chains of any length to an IRI with no outgoing edge.

    One row per distinct alias: (alias, final, hops, cycle). When branches exist, final
    is the least reachable end IRI and hops the least edge count to it. An alias whose
    walk meets a cycle before any end gets final and hops null and cycle true.

    Aliases with one target, nearly all, are settled first. What is left are the few with
    several targets, linked by what lies between them; their best end is improved until
    nothing changes.
    """
    edges = stage(redirect_edges(redirects).distinct(), "redirect-edges")
    chains = follow_single_targets(edges)
    forks = edges.join(chains, "alias", "left_anti")
    between = chains.select(F.col("alias").alias("target"), F.col("target").alias("_to"), "hops", "loop")
    reached = (forks.join(between, "target", "left").filter("loop IS NULL OR NOT loop")
               .select("alias", F.coalesce("_to", "target").alias("target"), (F.coalesce("hops", F.lit(0)) + 1).alias("hops")))
    names = forks.select(F.col("alias").alias("target")).distinct()
    open_forks = stage(reached.join(names, "target", "left_semi"), "redirect-forks")
    least = F.min(F.struct(F.col("target").alias("final"), "hops")).alias("best")
    ends = stage(reached.join(names, "target", "left_anti").groupBy("alias").agg(least), "redirect-ends")
    while not open_forks.isEmpty():
        passed = open_forks.join(ends.withColumnRenamed("alias", "target"), "target").select(
            "alias", F.struct(F.col("best.final").alias("final"), (F.col("best.hops") + F.col("hops")).alias("hops")).alias("best"))
        better = stage(ends.unionByName(passed).groupBy("alias").agg(F.min("best").alias("best")), "redirect-ends")
        changed = not better.exceptAll(ends).isEmpty()
        ends = better
        if not changed:
            break
    onward = ends.select(F.col("alias").alias("target"), "best").join(names, "target", "right")
    settled = chains.join(onward.withColumn("_fork", F.lit(True)), "target", "left").select(
        "alias", F.when(F.col("loop"), None).when(F.col("_fork"), F.struct(F.col("best.final").alias("final"), (F.col("best.hops") + F.col("hops")).alias("hops")))
        .otherwise(F.struct(F.col("target").alias("final"), "hops")).alias("best"))
    every = settled.unionByName(forks.select("alias").distinct().join(ends, "alias", "left"))
    return every.select("alias", "best.final", F.col("best.hops").cast("int").alias("hops"), F.col("best.final").isNull().alias("cycle"))


def closure_dictionary(types: DataFrame, redirects: DataFrame, classes=DEFAULT_CLASSES) -> DataFrame:
    """Set of (entity, class): typed entities plus every alias with the classes of its
    final redirect target. Aliases caught in cycles get none."""
    entities = typed_entities(types, classes).distinct()
    finals = resolve_redirect_chains(redirects).filter(~F.col("cycle"))
    aliased = (finals.join(entities.withColumnRenamed("entity", "final"), "final")
               .select(F.col("alias").alias("entity"), "entity_class"))
    return entities.unionByName(aliased).distinct()


def multi_class_entities(dictionary: DataFrame, redirects: DataFrame) -> DataFrame:
    """Entities with two or more distinct classes, their sorted classes and whether the
    entity is itself a redirect alias."""
    multi = (dictionary.groupBy("entity")
             .agg(F.array_sort(F.collect_set("entity_class")).alias("classes"))
             .filter(F.size("classes") >= 2))
    aliases = redirects.select(F.col("subject").alias("entity")).distinct().withColumn("is_alias", F.lit(True))
    return (multi.join(aliases, "entity", "left")
            .select("entity", "classes", F.coalesce("is_alias", F.lit(False)).alias("is_alias")))


def aliases_per_entity(types: DataFrame, redirects: DataFrame, classes=DEFAULT_CLASSES) -> DataFrame:
    """Typed entities with at least one redirect alias: the sorted distinct aliases and their count."""
    entities = typed_entities(types, classes).select("entity").distinct()
    edges = redirect_edges(redirects).select(F.col("target").alias("entity"), "alias").distinct()
    grouped = (edges.join(entities, "entity", "left_semi")
               .groupBy("entity").agg(F.array_sort(F.collect_list("alias")).alias("aliases")))
    return grouped.select("entity", F.size("aliases").cast("int").alias("n_aliases"), "aliases")
