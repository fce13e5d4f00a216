"""Text quality by logistic regression over hashed word n-grams, learned with FTRL.

Features are single words, symbols and pairs of them, as written, hashed into a fixed
number of weights. Follow-the-regularised-leader updates keep a rate for every weight and
hold weights without clear evidence at zero, so a few passes suffice and the model stays
sparse. A text is scored as one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nerforge.llm.words import SYMBOLS_APART, add_columns, shingle_hashes, word_hashes
from nerforge.session import stage

WEIGHT_BITS = 20


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the numbers of its weights, ascending, and its n-gram counts scaled to length 1."""
    words, offsets = word_hashes(texts, SYMBOLS_APART, lower=False)
    pairs, pair_offsets = shingle_hashes(words, offsets, 2)
    words, pairs = ((h >> np.uint64(64 - WEIGHT_BITS)).astype(np.int32) for h in (words, pairs))
    for k in range(len(texts)):
        both = np.concatenate((words[offsets[k]:offsets[k + 1]], pairs[pair_offsets[k]:pair_offsets[k + 1]]))
        number, count = np.unique(both, return_counts=True)
        yield number, count / np.sqrt(max(1, count @ count))


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def learn_quality(sample: DataFrame, passes: int = 3, rate: float = 1.0, l1: float = 0.1, l2: float = 0.1) -> np.ndarray:
    """Weights, the bias last, from rows (label, text, weight).

    The sample has to be bounded: its features, not its texts, are written once and read by
    the driver row after row. A null text counts as empty. Without rows all weights are 0.
    """
    def count(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([n.astype("<i4").tobytes() + v.astype("<f4").tobytes() for n, v in _features(texts)], pa.binary())]

    rows = stage(add_columns(sample.repartition(8), "features binary", count).select("label", "weight", "features"), "quality-sample")
    size = (1 << WEIGHT_BITS) + 1
    gradient, squares = np.zeros(size), np.zeros(size)

    def current(at):
        g = gradient[at]
        return np.where(np.abs(g) > l1, (np.sign(g) * l1 - g) / ((1 + np.sqrt(squares[at])) / rate + l2), 0.0)

    for _ in range(passes):
        for row in rows.toLocalIterator():
            number, value = np.frombuffer(row["features"], "<i4").reshape(2, -1)
            number, value = np.append(number, size - 1), np.append(value.view("<f4"), 1.0)
            now = current(number)
            step = (_sigmoid(now @ value) - row["label"]) * row["weight"] * value
            gradient[number] += step - (np.sqrt(squares[number] + step * step) - np.sqrt(squares[number])) / rate * now
            squares[number] += step * step
    return current(slice(None)).astype(np.float32)


def score_quality(documents: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Add to every row ``score``, the probability of label 1 for the whole text.

    A null or empty text has no features and gets the score of the bias alone. A column
    already named ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score(texts: pa.Array) -> list[pa.Array]:
        known = shared.value
        return [pa.array([float(_sigmoid(known[n] @ v + known[-1])) for n, v in _features(texts)], pa.float64())]

    return add_columns(documents, "score double", score, text)
