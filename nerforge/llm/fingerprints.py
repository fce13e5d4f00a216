"""I-Match document fingerprints over a lexicon of terms with middling document frequency.

Very common terms say nothing and very rare ones change with every typo, so only terms
within a band of inverse document frequency count. The lexicon is dealt at random into
many small subsets. For each subset the document's distinct terms are sorted and hashed
to one mark; the fingerprint is the row of marks. An edit only changes the marks of the
subsets that hold a changed term, so the share of equal marks tells how alike two
documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nerforge.session import stage

_SPACE = r"[\x20\x09-\x0D]+"

#: Leading bits of a term's hash that choose its subset: 128 subsets.
SUBSET_BITS = 7


def term_codes(text: str) -> Column:
    """Hashes of the distinct lower-cased words of a text; none for null."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _SPACE), "")
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def band_lexicon(documents: DataFrame, text: str = "text", lowest_idf: float = 1.5, highest_idf: float = 4.5) -> DataFrame:
    """Rows (code): the terms whose ln(documents / document frequency) lies in the band.

    All documents count. A term of the band is in at least exp(-highest_idf) of them (1.1%
    by default), so the lexicon has at most 90 times as many terms as an average document
    has distinct ones, however many documents there are.
    """
    counts = documents.select(F.explode(term_codes(text)).alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(F.lit(float(max(documents.count(), 1))) / F.col("df"))
    return stage(counts.filter(idf.between(lowest_idf, highest_idf)).select("code"), "lexicon")


def add_fingerprint(rows: DataFrame, lexicon: DataFrame, text: str = "text", name: str = "marks") -> DataFrame:
    """Add the marks of a text, ascending by subset: an array of subset number * 65536 + 16 bits of hash.

    A text without lexicon terms has a single mark over all of its terms, so other texts
    still differ from it. A null text counts as empty. Equal texts have equal marks. A
    column already named ``name`` is replaced.
    """
    codes = lexicon.agg(F.sort_array(F.collect_set("code"))).scalar()
    subset = lambda code: F.shiftrightunsigned(code, 64 - SUBSET_BITS).cast("int")
    mark = lambda at, code: (at * 65536 + code.bitwiseAND(F.lit(65535))).cast("int")

    def add(state, code):
        same = state["subset"] == subset(code)
        done = F.when(same | (state["subset"] < 0), state["marks"]).otherwise(F.array_append(state["marks"], mark(state["subset"], state["hash"])))
        return F.struct(subset(code).alias("subset"), F.xxhash64(F.when(same, state["hash"]).otherwise(0), code).alias("hash"), done.alias("marks"))

    start = F.struct(F.lit(-1).alias("subset"), F.lit(0).cast("long").alias("hash"), F.array().cast("array<int>").alias("marks"))
    finish = lambda state: F.when(state["subset"] >= 0, F.array_append(state["marks"], mark(state["subset"], state["hash"])))
    whole = F.array(mark(F.lit(1 << SUBSET_BITS), F.xxhash64(F.sort_array("_terms"))))
    return (rows.withColumn("_terms", term_codes(text)).withColumn("_found", F.array_intersect(codes, "_terms"))
            .withColumn(name, F.coalesce(F.aggregate("_found", start, add, finish), whole)).drop("_terms", "_found"))


def as_text(marks: str) -> Column:
    """The fingerprint as a string: six hex digits a mark, separated by dashes."""
    return F.lower(F.array_join(F.transform(marks, lambda m: F.lpad(F.hex(m), 6, "0")), "-"))


def likeness(one: str, other: str) -> Column:
    """Share of equal marks among the subsets that either fingerprint has a mark for (0 to 1)."""
    subsets = lambda marks: F.transform(marks, lambda m: F.shiftright(m, 16))
    return F.size(F.array_intersect(one, other)) / F.size(F.array_union(subsets(one), subsets(other)))
