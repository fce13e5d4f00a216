"""Articles to write: link targets without a page, with a class guessed from their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nerforge.functions.iri import percent_decode, title_to_iri
from nerforge.session import stage

#: The guess for entities that the dictionary gives no class.
OTHER = ""


def name_words(mentions: DataFrame) -> DataFrame:
    """Distinct (entity, word): lower-cased words of each entity's title and of the texts that link to it, its first word marked."""
    title = F.replace(percent_decode(F.regexp_extract("entity", r"([^/]*)$", 1)), F.lit("_"), F.lit(" "))
    words = lambda name: F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    both = F.concat(words(title), words(F.col("form")), F.transform(F.slice(words(title), 1, 1), lambda w: F.concat(F.lit("^"), w)))
    return mentions.select("entity", "form").distinct().select("entity", F.explode(both).alias("word")).distinct()


def guess_classes(words: DataFrame, known: DataFrame) -> DataFrame:
    """(entity, guess): the class whose entities have the most similar names, by naive Bayes.

    ``known`` holds distinct (entity, entity_class) to learn from; entities in it get no guess.
    Without any, nobody gets one.
    """
    # One row per class.
    sizes = {r["entity_class"]: r["count"] for r in known.groupBy("entity_class").count().collect()}
    if not sizes:
        return words.select("entity", F.lit(None).cast("string").alias("guess")).limit(0)
    names = {name: f"n{k}" for k, name in enumerate(sorted(sizes))}
    seen = stage(words.join(known, "entity").groupBy("word").agg(*[F.count_if(F.col("entity_class") == name).alias(column) for name, column in names.items()]), "class-words")
    score = lambda name: F.log(F.lit(float(sizes[name]))) + F.sum(F.log((F.coalesce(names[name], F.lit(0)) + 0.1) / (sizes[name] + 1)))
    return (words.join(known.select("entity"), "entity", "left_anti").join(seen, "word", "left").groupBy("entity")
            .agg(F.array_max(F.array(*[F.struct(score(name).alias("score"), F.lit(name).alias("name")) for name in names]))["name"].alias("guess")))


def red_link_articles(mentions: DataFrame, pages: DataFrame, dictionary: DataFrame, language: str = "pt") -> DataFrame:
    """(entity, rank, pages, classes, likely_class) for every mentioned entity that no page title has.

    pages counts the distinct articles that mention it, and rank orders by that, ties sharing
    one. likely_class is learnt from entities that have a page, so never from the entity's own
    dictionary rows; null means none of the dictionary's classes.
    """
    titles = pages.select(title_to_iri(F.col("title"), language).alias("entity")).distinct()
    mentions = stage(mentions.select("iri", "form", "entity").distinct(), "mentions")
    counts = mentions.join(titles, "entity", "left_anti").select("iri", "entity").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("pages"))
    counts = stage(counts, "red-links")
    # One row for each number of pages, which are far fewer than red links.
    steps = counts.groupBy("pages").agg(F.count(F.lit(1)).alias("n"))
    more = F.sum("n").over(Window.orderBy(F.desc("pages")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = steps.select("pages", (F.coalesce(more, F.lit(0)) + 1).alias("rank"))

    classes = stage(dictionary.groupBy("entity").agg(F.array_sort(F.collect_set("entity_class")).alias("classes")), "entity-classes")
    with_page = mentions.select("entity").distinct().join(titles, "entity", "left_semi").join(classes, "entity", "left")
    known = with_page.select("entity", F.explode(F.coalesce("classes", F.array(F.lit(OTHER)))).alias("entity_class"))
    guesses = guess_classes(name_words(mentions), stage(known, "known-classes"))
    return (counts.join(ranks, "pages").join(classes, "entity", "left").join(guesses, "entity", "left")
            .select("entity", "rank", "pages", F.coalesce("classes", F.array().cast("array<string>")).alias("classes"), F.nullif("guess", F.lit(OTHER)).alias("likely_class")))
