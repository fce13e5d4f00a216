"""Toxic texts, found through a lexicon whose terms are also recognised when misspelled.

The Levenshtein automata of all terms are intersected with the trie of the lexicon. The
result is one automaton that reads a word once and tells whether it is a term, or within
the allowed number of edits of one. Every hit is scored by its context: a term that stands
in quotation marks counts apart from one that the author uses. A small regression turns the
hits of a document into a probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nerforge.llm.words import add_columns

_QUOTES = "\"“”„«»‹›‟"
_DEAD = 0


class TermAutomaton(NamedTuple):
    """Character classes by code point (0: not part of a word) and the transitions of the intersected automaton.

    ``edits`` holds for each state the edits of a word that ends there, -1 if it is no term.
    """

    classes: np.ndarray
    moves: np.ndarray
    edits: np.ndarray
    longest: int


class ToxicityModel(NamedTuple):
    automaton: TermAutomaton
    weights: np.ndarray


def learn_terms(sample: DataFrame, surprise: float = 30.0, odds: float = 10.0) -> list[str]:
    """Words that mark label 1 in rows (label, text, weight), ascending.

    A word is counted once for every distinct pair of neighbours, so copies of a text count
    once. Terms are ``odds`` times as frequent with label 1 as with label 0, and their
    log-likelihood ratio is at least ``surprise``.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    beside = lambda shift: F.transform("words", lambda w, i: F.get("words", i + shift))
    uses = (sample.withColumn("words", words).select("label", F.explode(F.arrays_zip(
        F.col("words"), beside(-1).alias("before"), beside(1).alias("after"))).alias("use")))
    counts = (uses.select("label", F.col("use.words").alias("word"), F.xxhash64("use.before", "use.after").alias("beside")).distinct()
              .groupBy("word").agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b")).filter("a >= 3"))
    totals = uses.groupBy().agg(F.sum("label").alias("A"), F.sum(1 - F.col("label")).alias("B")).first()
    share = (totals["A"] or 0) / max(1, (totals["A"] or 0) + (totals["B"] or 0))
    if not 0 < share < 1:
        return []
    part = lambda n, p: F.when(n > 0, n * F.log(n / ((F.col("a") + F.col("b")) * p))).otherwise(0.0)
    ratio = 2 * (part(F.col("a"), share) + part(F.col("b"), 1 - share))
    often = F.col("a") / share >= odds * (F.col("b") + 0.5) / (1 - share)
    return sorted(row["word"] for row in counts.filter((ratio >= surprise) & often).select("word").collect())


def compile_terms(terms: list[str], ordinary: list[str] = (), fuzzy_from: int = 5) -> TermAutomaton:
    """Intersect the Levenshtein automata of the terms with their trie.

    One edit (a letter put in, left out or replaced) is allowed in terms of ``fuzzy_from``
    letters or more. ``ordinary`` words are never taken for misspelled terms. Capitals match
    their small letters.
    """
    trie, ends, fuzzy, innocent = [{}], {}, [False], set()
    terms = {t.lower() for t in terms if t}
    for term in sorted(terms | {w.lower() for w in ordinary if w}):
        node, path = 0, [0]
        for letter in term:
            if letter not in trie[node]:
                trie[node][letter] = len(trie)
                trie.append({})
                fuzzy.append(False)
            node = trie[node][letter]
            path.append(node)
        if term not in terms:
            innocent.add(node)
            continue
        ends[node] = len(term)
        for node in path if len(term) >= fuzzy_from else []:
            fuzzy[node] = True

    def closed(reached: set) -> frozenset:
        """With letters left out; without what an equal place with fewer edits covers."""
        reached |= {(child, 1) for node, used in reached if not used for child in trie[node].values() if fuzzy[child]}
        return frozenset((node, used) for node, used in reached if not used or (node, 0) not in reached)

    letters = sorted({letter for node in trie for letter in node})
    number = {letter: k + 2 for k, letter in enumerate(letters)}
    states = {frozenset(): _DEAD, closed({(0, 0)}): 1}
    waiting, moves = list(states), []
    for state in waiting:
        options = {letter for node, _ in state for letter in trie[node]}
        row = {}
        for letter in [None, *sorted(options)]:
            reached = {(trie[node][letter], used) for node, used in state if letter in trie[node] and (not used or fuzzy[trie[node][letter]])}
            for node, used in state:
                if not used and fuzzy[node]:
                    reached.add((node, 1))
                    reached |= {(child, 1) for child in trie[node].values() if fuzzy[child]}
            target = closed(reached)
            if target not in states:
                states[target] = len(states)
                waiting.append(target)
            row[letter] = states[target]
        line = np.full(len(letters) + 2, row[None], np.int32)
        for letter in options:
            line[number[letter]] = row[letter]
        moves.append(line)
    edits = np.array([-1 if any(not used and node in innocent for node, used in state) else
                      min((used for node, used in state if node in ends and (not used or ends[node] >= fuzzy_from)), default=-1)
                      for state in states], np.int8)
    classes = np.fromiter((chr(c).isalnum() for c in range(0x110000)), np.uint16, 0x110000)
    for letter, k in number.items():
        classes[[ord(c) for c in (letter, letter.upper()) if len(c) == 1]] = k
    return TermAutomaton(classes, np.array(moves), edits, max(ends.values(), default=0) + 1)


def find_terms(texts: pa.Array, automaton: TermAutomaton, window: int = 12) -> dict[str, np.ndarray]:
    """Hits in all texts: text number, start and length in characters, edits, and whether it is quoted.

    A hit is quoted if a quotation mark stands within ``window`` words before it and another
    one within as many after it.
    """
    texts = pc.fill_null(pc.cast(texts, pa.large_string()), "")
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    points = np.frombuffer(b"".join(t.encode("utf-32-le", "replace") for t in texts.to_pylist()), "<u4")
    classes = automaton.classes[points]
    inside = np.concatenate((classes > 0, [False]))
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    stops = inside[:-1] & ~inside[1:]
    edges = bounds[1:-1][bounds[1:-1] < len(points)]
    starts[edges] = inside[edges]
    before = bounds[1:-1][bounds[1:-1] > 0] - 1
    stops[before] = inside[before]
    starts, stops = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    size = stops - starts
    alive = np.flatnonzero(size <= automaton.longest)
    state = np.ones(len(alive), np.int32)
    found = []
    for k in range(automaton.longest + 1):
        over = size[alive] == k
        found.append((alive[over], state[over]))
        alive, state = alive[~over], state[~over]
        state = automaton.moves[state, classes[starts[alive] + k]]
        alive, state = alive[state != _DEAD], state[state != _DEAD]
    word, state = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
    hit = automaton.edits[state] >= 0
    order = np.argsort(word[hit])
    word, edits = word[hit][order], automaton.edits[state][hit][order]
    owner = np.searchsorted(bounds, starts[word], "right") - 1
    quotes = np.flatnonzero(np.isin(points, [ord(q) for q in _QUOTES]))
    low = np.maximum(bounds[owner], starts[np.maximum(word - window, 0)] if len(starts) else 0)
    high = np.minimum(bounds[owner + 1], stops[np.minimum(word + window, len(stops) - 1)] if len(stops) else 0)
    quoted = ((np.searchsorted(quotes, starts[word]) > np.searchsorted(quotes, low))
              & (np.searchsorted(quotes, high) > np.searchsorted(quotes, stops[word])))
    return {"text": owner, "start": starts[word] - bounds[owner], "length": size[word], "edits": edits, "quoted": quoted}


def _counts(hits: dict[str, np.ndarray], rows: int) -> np.ndarray:
    """Per text, for hits used and quoted, exact and misspelled: 1 + log of their number, 0 for none; a constant last."""
    kind = hits["quoted"].astype(int) + 2 * (hits["edits"] > 0)
    counts = np.bincount(hits["text"] * 4 + kind, minlength=4 * rows).reshape(rows, 4)
    return np.hstack((np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0), np.ones((rows, 1))))


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def ordinary_words(sample: DataFrame, automaton: TermAutomaton, odds: float = 10.0) -> list[str]:
    """Words near a term that are no misspellings of it: they do not mark label 1 in rows (label, text, weight)."""
    found = _with_hits(sample, automaton).withColumn("hit", F.explode("hits")).filter("hit.edits > 0")
    words = found.select("label", "weight", F.lower(F.expr("substring(text, hit.start + 1, hit.length)")).alias("word"))
    labels = {row["label"]: row["n"] for row in sample.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    uses = words.groupBy("word").agg(*[F.sum(F.when(F.col("label") == k, F.col("weight")).otherwise(0.0)).alias(f"n{k}") for k in (0, 1)])
    return sorted(row["word"] for row in uses.filter(F.col("n0") * odds * labels.get(1, 0) > F.col("n1") * labels.get(0, 0)).select("word").collect())


def learn_toxicity(sample: DataFrame, terms: list[str] | None = None, ridge: float = 0.01) -> ToxicityModel:
    """Fit the weights of used, quoted, exact and misspelled terms on bounded rows (label, text, weight).

    ``terms`` are learned from the same rows if not given. One half of the texts tells which
    words are no misspellings and the other half gives the weights, so that these allow for
    such words that no sample holds. Without rows every text scores 0.5.
    """
    terms = learn_terms(sample) if terms is None else terms
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    automaton = compile_terms(terms, ordinary_words(sample.filter(half == 0), compile_terms(terms)))
    shared = sample.sparkSession.sparkContext.broadcast(tuple(automaton))

    def count(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(_counts(find_terms(texts, TermAutomaton(*shared.value)), len(texts)).tolist(), pa.list_(pa.float64()))]

    rows = add_columns(sample.filter(half == 1), "counts array<double>", count).groupBy("label", "counts").agg(F.sum("weight").alias("weight")).toPandas()
    weights = np.zeros(5)
    if len(rows):
        x, y, n = np.array(rows["counts"].tolist()), rows["label"].to_numpy(float), rows["weight"].to_numpy(float)
        for _ in range(30):
            p = _sigmoid(x @ weights)
            slope = x.T @ (n * (p - y)) + ridge * weights
            weights -= np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge * np.eye(5), slope)
    return ToxicityModel(automaton, weights)


HITS = "array<struct<start:int,length:int,edits:int,quoted:boolean>>"


def _as_lists(hits: dict[str, np.ndarray], rows: int) -> pa.Array:
    offsets = np.searchsorted(hits["text"], np.arange(rows + 1)).astype(np.int32)
    names = ("start", "length", "edits")
    spans = pa.StructArray.from_arrays([*(pa.array(hits[k].astype(np.int32)) for k in names), pa.array(hits["quoted"])], [*names, "quoted"])
    return pa.ListArray.from_arrays(pa.array(offsets), spans)


def _with_hits(rows: DataFrame, automaton: TermAutomaton) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(tuple(automaton))
    return add_columns(rows, f"hits {HITS}", lambda texts: [_as_lists(find_terms(texts, TermAutomaton(*shared.value)), len(texts))])


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add to every row ``score``, the probability that the whole text is toxic, and ``hits``.

    ``hits`` has the place of every term in characters, its edits and whether it is quoted.
    A null or empty text has no hits and gets the score of such a text. Columns of the new
    names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast((tuple(model.automaton), model.weights))

    def score(texts: pa.Array) -> list[pa.Array]:
        automaton, weights = shared.value
        hits = find_terms(texts, TermAutomaton(*automaton))
        return [pa.array(_sigmoid(_counts(hits, len(texts)) @ weights)), _as_lists(hits, len(texts))]

    return add_columns(documents, f"score double, hits {HITS}", score, text)
