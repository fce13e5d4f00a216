"""Hashes of all words of a batch of texts, computed with numpy over the Arrow buffer.

A word's hash depends on its bytes alone, so equal words hash alike in every task. The
buffer is read in windows cut between words: memory follows the window, not the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

WINDOW = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256)
LOWER[65:91] += 32
_ALNUM = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])

# Byte classes: 0 separates words; a change between other classes starts a new word.
BY_SPACE = np.where(SPACE, 0, 1).astype(np.uint8)
BY_PUNCTUATION = np.where(_ALNUM, 1, 0).astype(np.uint8)
SYMBOLS_APART = np.where(SPACE, 0, np.where(_ALNUM, 1, 2)).astype(np.uint8)

def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: pa.Array, classes: np.ndarray = BY_SPACE, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and n + 1 offsets: text i has words offsets[i]:offsets[i + 1].

    A null text has no words. ``lower`` folds A-Z only.
    """
    texts = pc.fill_null(pc.cast(texts, pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    values = _VALUES[LOWER] if lower else _VALUES
    hashes, starts, at = [], [], 0
    power = inverse = np.empty(0, np.uint64)
    while at < len(data):
        size = WINDOW
        while True:
            end = min(at + size, len(data))
            kinds = classes[data[at:end]]
            if end == len(data):
                break
            gaps = np.flatnonzero(kinds == 0)
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                kinds = kinds[:end - at]
                break
            size *= 2
        breaks = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
        inner = bounds[np.searchsorted(bounds, at, "right"):np.searchsorted(bounds, end, "left")] - at
        breaks = np.unique(np.concatenate(([0], breaks, inner, [end - at])))
        word = kinds[breaks[:-1]] > 0
        first, last = breaks[:-1][word], breaks[1:][word]
        if len(power) < end - at:
            power, inverse = _powers(_BASE, end - at), _powers(_INVERSE, end - at)
        total = np.zeros(end - at + 1, np.uint64)
        np.cumsum(values[data[at:end]] * power[:end - at], out=total[1:])
        hashes.append(mixed((total[last] - total[first]) * inverse[first]))
        starts.append(first + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds, "left")


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words of each text, with n + 1 offsets.

    A text with fewer words, but at least one, has its whole word sequence as its only run.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate(([0], np.cumsum(runs)))
    owner = np.repeat(np.arange(len(counts)), runs)
    first = np.arange(out_offsets[-1]) - out_offsets[owner] + offsets[owner]
    end = offsets[owner + 1]
    total = np.zeros(len(first), np.uint64)
    for k in range(length):
        there = first + k < end
        total = mixed(total * np.uint64(31) + np.where(there, words[np.minimum(first + k, len(words) - 1)], np.uint64(k)))
    return total, out_offsets


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 4 << 20):
    """The batch in slices of at most ``most`` bytes of text (one row at least)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, n in enumerate(lengths):
        if i > start and total + n > most:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(n)
    if batch.num_rows > start:
        yield batch.slice(start)


def add_columns(rows: DataFrame, fields: str, compute: Callable[[pa.Array], list[pa.Array]], text: str = "text") -> DataFrame:
    """Add to every row the columns that ``compute`` makes of a slice of texts; existing ones of the names are replaced."""
    added = StructType.fromDDL(fields)
    rows = rows.drop(*added.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part.column(text))], [*part.schema.names, *added.names])

    return rows.mapInArrow(run, StructType(rows.schema.fields + added.fields))
