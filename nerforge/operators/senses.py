"""Which entity an ambiguous name means in an article, judged by what else the article links.

Every article has a vector of what it links: each entity adds or takes away 1 in 64 places, as
the bits of its hash say. Articles that link the same entities get similar vectors, and no pair
of entities is ever formed. A sense of a name is the sum of the vectors of the articles that
use the name for it. Taking one article out of that sum leaves what the others say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nerforge.session import stage

PLACES = 64
#: Length of an article's vector. Whole numbers make sums exact in any order.
LENGTH = 1 << 12
#: How much likeness may count against the logarithm of frequency.
WEIGHTS = (0.0, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _bits() -> Column:
    """For each place, how many of a group's entities have that bit set."""
    return F.array(*[F.sum(F.getbit(F.xxhash64("entity"), F.lit(i)).cast("long")) for i in range(PLACES)])


def name_uses(mentions: DataFrame) -> DataFrame:
    """(iri, form, linked, shared, candidates, senses, context) for each ambiguous name of each article.

    linked holds what the article links with the name, shared those of them that other
    articles link with it too, and candidates counts what others link with it. context is the
    vector of the article's links with other names.
    """
    mentions = stage(mentions.select("iri", "form", "entity").distinct(), "mentions")
    counts = stage(mentions.groupBy("form", "entity").agg(F.count(F.lit(1)).alias("articles")), "sense-counts")
    forms = stage(counts.groupBy("form").agg(F.count(F.lit(1)).alias("senses")).filter("senses > 1"), "ambiguous-forms")
    uses = (mentions.join(counts.join(forms, "form"), ["form", "entity"]).groupBy("iri", "form")
            .agg(F.collect_list("entity").alias("linked"), F.first("senses").alias("senses"), _bits().alias("_own"),
                 F.collect_list(F.when(F.col("articles") > 1, F.col("entity"))).alias("shared")))
    whole = mentions.groupBy("iri").agg(_bits().alias("_all"), F.count(F.lit(1)).alias("_links"))
    others = F.col("_links") - F.size("linked")
    raw = F.zip_with("_all", "_own", lambda every, own: (2 * (every - own) - others).cast("double"))
    joined = uses.join(whole, "iri").withColumn("_raw", raw).withColumn("_norm", F.sqrt(_dot(F.col("_raw"), F.col("_raw"))))
    context = F.transform("_raw", lambda x: F.when(F.col("_norm") > 0, F.round(LENGTH * x / F.col("_norm"))).otherwise(0).cast("long"))
    return joined.select("iri", "form", "linked", "shared", "senses", context.alias("context"),
                         (F.col("senses") - F.size("linked") + F.size("shared")).alias("candidates"))


def weigh_senses(uses: DataFrame, most: int) -> DataFrame:
    """The uses with two candidates or more, and ranked: the ``most`` senses that other articles use most often, as (rarity, entity, likeness).

    rarity is the negative number of those articles. Only what the article itself links can
    fall in that order once the article is left out, so as many more senses are looked at.
    """
    summed = F.array(*[F.sum(F.col("context")[i]) for i in range(PLACES)])
    senses = uses.select("form", F.explode("linked").alias("entity"), "context").groupBy("form", "entity").agg(
        F.count(F.lit(1)).alias("articles"), summed.alias("sum"))
    senses = stage(senses, "senses")
    uses = uses.filter("candidates > 1 AND size(shared) > 0")
    needed = uses.groupBy("form").agg((F.max(F.size("linked")) + most).alias("needed"))
    # Ranks are found without the vectors, which would be sorted along.
    order = (senses.select("form", "entity", "articles").selectExpr("form", "entity", "row_number() OVER (PARTITION BY form ORDER BY articles DESC, entity) AS place")
             .join(needed, "form").filter("place <= needed").select("form", "entity", "place"))
    # One row for each name, so that a use meets all its senses at once and is never repeated for each.
    named = stage(senses.join(order, ["form", "entity"]).groupBy("form").agg(
        F.sort_array(F.collect_list(F.struct("place", "entity", "articles", "sum"))).alias("known")), "ranked-senses")

    def own(sense: Column) -> Column:
        return F.array_contains("linked", sense["entity"])

    def articles(sense: Column) -> Column:
        return sense["articles"] - own(sense).cast("long")

    def weighed(sense: Column) -> Column:
        alike = _dot(sense["sum"], F.col("context")) - F.when(own(sense), _dot(F.col("context"), F.col("context"))).otherwise(0.0)
        # One article more in the divisor: a single similar article says less than many.
        likeness = alike / F.lit(float(LENGTH) ** 2) / (articles(sense) + 1)
        return F.struct((-articles(sense)).alias("rarity"), sense["entity"].alias("entity"), likeness.alias("likeness"))

    others = F.filter(F.slice("known", F.lit(1), F.size("linked") + most), lambda sense: articles(sense) > 0)
    return uses.join(named, "form").select("iri", "form", "shared", "candidates", F.slice(F.sort_array(F.transform(others, weighed)), 1, most).alias("ranked"))


def _choice(weight: Column) -> Column:
    """The ranked sense with the highest score; of equal ones the first."""
    scores = F.transform("ranked", lambda s: F.log(-s["rarity"]) + weight * s["likeness"])
    return F.element_at("ranked", F.array_position(scores, F.array_max(scores)).cast("int"))["entity"]


def resolve_ambiguous_names(mentions: DataFrame, most: int = 50) -> DataFrame:
    """(iri, form, entity, candidates, frequent, chosen) for each mention whose name others use for two entities or more.

    Candidates are the entities that other articles link with the same name; a mention whose
    own entity is none of them gives no row. frequent is the candidate linked most often, ties
    to the first in order. chosen also weighs, among the ``most`` frequent ones, how similar
    the article's other links are to those of the articles that mean each candidate.

    How much that counts is learnt from the known links of the other half of all articles, so
    a choice never rests on the link that it is compared with. Where links say nothing about
    senses, the weight comes out as 0 and chosen equals frequent.
    """
    choices = weigh_senses(stage(name_uses(mentions), "name-uses"), most).withColumn("_half", F.pmod(F.xxhash64("iri"), F.lit(2)))
    choices = stage(choices, "weighed-senses")
    hits = [F.sum(F.array_contains("shared", _choice(F.lit(weight))).cast("long")).alias(str(place)) for place, weight in enumerate(WEIGHTS)]
    known = {row["_half"]: row[1:] for row in choices.groupBy("_half").agg(*hits).collect()}
    best = [WEIGHTS[known[half].index(max(known[half]))] if half in known else WEIGHTS[0] for half in (1, 0)]
    weight = F.when(F.col("_half") == 0, best[0]).otherwise(best[1])
    return choices.select("iri", "form", F.explode("shared").alias("entity"), F.col("candidates").cast("long").alias("candidates"),
                          F.element_at("ranked", 1)["entity"].alias("frequent"), _choice(weight).alias("chosen"))
