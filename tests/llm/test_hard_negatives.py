"""Exact scores, and hard negatives against a search through all rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from nerforge.llm.hard_negatives import exact_scores, hard_negatives


def test_scores_are_exact():
    draw = np.random.default_rng(1)
    for width, most in ((1, 2**30), (7, 3), (64, 2**27), (3000, 40_000)):
        one, other = (draw.integers(-most, most, (n, width), dtype=np.int32, endpoint=True) for n in (5, 9))
        other[0] = one[0]
        assert (exact_scores(one, other) == [[sum(int(a) * int(b) for a, b in zip(x, y, strict=True)) for y in other] for x in one]).all()
    assert (exact_scores(np.zeros((2, 3), np.int32), np.zeros((1, 3), np.int32)) == 0).all()


def plain(rows, is_anchor):
    """(anchor, positive, rank, negative, scores) by comparing every anchor with every row."""
    whole = {}
    for key, label, vector in sorted((r for r in rows if None not in r and None not in r[2] and all(map(math.isfinite, r[2]))), key=lambda r: r[:2]):
        whole.setdefault(key, (label, [math.floor(256 * x) for x in vector]))
    found = set()
    for anchor, (label, a) in whole.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), key, other) for key, (other, b) in whole.items() if key != anchor and len(a) == len(b))
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(-s, key) for s, key, other in scored if other != label and 50 * -score <= 100 * -s <= 95 * -score]
            found |= {(anchor, positive, k, key, -score, s) for k, (s, key) in enumerate(fits[:3], 1)}
    return found


def test_equals_a_search_through_all_rows(spark):
    draw = random.Random(4)
    vector = lambda n=6: [round(draw.uniform(-0.2, 1), 1) for _ in range(n)]
    rows = [(k, draw.choice([1, 1, 1, 2, 3]), vector()) for k in range(400)]
    rows += [(401, None, vector()), (None, 1, vector()), (402, 1, None), (403, 1, [0.5, None, 1.0, 1.0, 1.0, 1.0]), (404, 1, [math.inf] * 6), (405, 2, [math.nan] * 6)]
    rows += [(410 + k, 1 + k % 2, vector(3)) for k in range(20)] + [(500, 9, vector()), (510, 1, [0.0] * 6), *rows[:15]]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, label int, embedding array<double>, rank string")
    got = hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert len(found := got.collect()) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain(rows, lambda key: key % 10 == 0)
    assert hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_no_block_of_vectors_is_broadcast(spark):
    rows = spark.createDataFrame([(k, k % 3, [float(k % 7), 1.0]) for k in range(40)], "vec_id long, label int, embedding array<double>")
    assert "Broadcast" not in hard_negatives(rows, F.col("vec_id") % 10 == 0)._jdf.queryExecution().executedPlan().toString()
