"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of the n-grams that are frequent in it. The filters are
stored bit-sliced: a slot holds one bit for each language, so a look-up of an n-gram ANDs a
few slots and returns the set of all languages that contain it. The bits are counted for
each language over the whole text, the count expected from false positives is taken off,
and the language with the highest count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nerforge.llm.words import LOWER, add_columns, slices

GRAM, SLOT_BITS = 5, 19
UNKNOWN = "und"
_PROBES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_PLAIN = np.where([chr(b).isalpha() or b >= 128 for b in range(256)], LOWER, 32).astype(np.uint8)


class LanguageFilters(NamedTuple):
    """Names by bit, most frequent first; slots of 64 languages each; false-positive rate of each language."""

    names: list[str]
    slots: list[np.ndarray]
    false_rates: list[float]


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams of the texts joined, and for each text the place of its first one and the end of its last.

    An n-gram is GRAM bytes of UTF-8, A-Z lower-cased, with each run of ASCII characters
    other than letters as one blank.
    """
    texts = pc.fill_null(pc.cast(texts, pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = _PLAIN[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]]
    bounds = bounds - bounds[0]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    ends = np.concatenate(([0], np.cumsum(keep)))[bounds]
    data = data[keep].astype(np.uint64)
    size = max(0, len(data) - GRAM + 1)
    grams = np.zeros(size, np.uint64)
    for k in range(GRAM):
        grams |= data[k:k + size] << np.uint64(8 * k)
    return grams, np.minimum(ends[:-1], size), np.clip(ends[1:] - GRAM + 1, np.minimum(ends[:-1], size), size)


def _slots(grams: np.ndarray, probe: np.uint64) -> np.ndarray:
    return (grams * probe) >> np.uint64(64 - SLOT_BITS)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    rows_per_language: int = 3000, least_rate: float = 5e-5) -> LanguageFilters:
    """Filters of the n-grams that make up at least ``least_rate`` of a language's text.

    They are fitted on a sample of about ``rows_per_language`` rows of each language, chosen
    by a hash of the key. Rows with a null text or language are left out. Without any row
    the filters know no language.
    """
    labelled = labelled.filter(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull()).select(
        F.xxhash64(key).alias("hash"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    rows = sorted(((r["n"], r["lang"]) for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()), reverse=True)
    names = [name for _, name in rows]
    shares = labelled.sparkSession.createDataFrame([(name, min(1.0, rows_per_language / n)) for n, name in rows], "lang string, share double")
    sample = labelled.join(F.broadcast(shares), "lang").filter("pmod(hash, 1000003) < share * 1000003").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                grams, first, end = _grams(part.column("text"))
                langs = part.column("lang").to_numpy(zero_copy_only=False)
                for name in set(langs):
                    mine = [grams[a:b] for a, b, x in zip(first, end, langs, strict=True) if x == name]
                    gram, n = np.unique(np.concatenate(mine), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram)), pa.array(gram.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(F.broadcast(totals), "lang").filter(F.col("n") >= least_rate * F.col("total")).select("lang", "gram").toPandas()
    counts.unpersist()

    slots = [np.zeros(1 << SLOT_BITS, np.uint64) for _ in range(0, len(names), 64)]
    false_rates = []
    for bit, name in enumerate(names):
        grams = frequent["gram"][frequent["lang"] == name].to_numpy(np.int64).view(np.uint64)
        mask, mine = np.uint64(1 << bit % 64), slots[bit // 64]
        for probe in _PROBES:
            at = np.unique(_slots(grams, probe))
            mine[at] |= mask
        false_rates.append(float(np.mean((mine & mask) > 0)) ** len(_PROBES))
    return LanguageFilters(names, slots, false_rates)


def identify_languages(documents: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add to every row ``lang_pred`` and ``score``, the share of the text's n-grams that this language knows (0 to 1).

    Whole texts count. A null text or one without a letter is ``und`` with score 0, and so
    is every text if the filters know no language. A text too short for an n-gram gets the
    most frequent language with score 0. Columns of the new names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(filters))

    def decide(texts: pa.Array) -> list[pa.Array]:
        known = LanguageFilters(*shared.value)
        grams, first, end = _grams(texts)
        total = np.maximum(end - first, 1)
        at = [_slots(grams, probe) for probe in _PROBES]
        scores = np.zeros((max(1, len(known.names)), len(texts)))
        for block, slots in enumerate(known.slots):
            found = slots[at[0]]
            for places in at[1:]:
                found &= slots[places]
            for bit, rate in enumerate(known.false_rates[64 * block:64 * block + 64]):
                hits = np.zeros(len(grams) + 1, np.int64)
                np.cumsum((found >> np.uint64(bit)) & np.uint64(1), out=hits[1:], dtype=np.int64)
                share = (hits[end] - hits[first]) / total
                scores[64 * block + bit] = np.clip((share - rate) / (1 - rate), 0, 1)
        names = np.array([*known.names, UNKNOWN], object)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        best = np.where(lettered & bool(known.names), scores.argmax(axis=0), len(known.names))
        return [pa.array(names[best], pa.string()), pa.array(np.where(best < len(known.names), scores.max(axis=0), 0.0))]

    return add_columns(documents, "lang_pred string, score double", decide, text)
