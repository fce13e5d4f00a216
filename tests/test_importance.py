"""PageRank against the solution of its equations."""

from __future__ import annotations

import numpy as np
import pytest

from nerforge.operators import importance
from nerforge.operators.importance import page_rank, resolved_links
from nerforge.session import stage


def test_scores_solve_the_equations(spark):
    draw = np.random.default_rng(2)
    pairs = {(f"p{a}", f"p{b}") for a, b in zip(draw.integers(0, 40, 150), draw.integers(0, 60, 150), strict=True)} | {(f"p{k}", "hub") for k in range(40)} | {("hub", "hub")}
    links = spark.createDataFrame([(a, "l", b) for a, b in [*pairs, *list(pairs)[:9], ("p1", "alias"), ("alias", "p2")]], "subject string, predicate string, object string")
    finals = spark.createDataFrame([("alias", "hub"), ("p59", None)], "alias string, final string")
    pairs |= {("p1", "hub"), ("hub", "p2")}
    names = sorted({x for pair in pairs for x in pair})
    at = {x: k for k, x in enumerate(names)}
    flow = np.zeros((len(names), len(names)))
    for a, b in pairs:
        flow[at[b], at[a]] = 1
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * flow, np.full(len(names), 0.15 / len(names)))
    got = {r["entity"]: r["score"] for r in page_rank(resolved_links(links, finals)).collect()}
    assert got == pytest.approx(dict(zip(names, exact.tolist(), strict=True)), rel=1e-3) and sum(got.values()) == pytest.approx(1)


def test_few_tables_are_written_however_slowly_scores_fade(spark, monkeypatch):
    written = []
    monkeypatch.setattr(importance, "stage", lambda rows, name: written.append(name) or stage(rows, name))
    # Two rings with a link between them: all scores stay within the rings.
    pairs = [(f"r{k // 20}-{k % 20}", f"r{k // 20}-{(k + 1) % 20}") for k in range(40)] + [("r0-0", "r1-0")]
    scores = {r["entity"]: r["score"] for r in page_rank(spark.createDataFrame(pairs, "source string, target string")).collect()}
    assert len(scores) == 40 and scores["r1-0"] > scores["r0-0"] and sum(scores.values()) == pytest.approx(1)
    assert len(written) <= 25
