"""Shards, mixtures and orders on small tables with one dominant source and odd rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from nerforge.llm.mixing import block_quotas, cycling_weights, mix_sources, source_targets, word_count
from nerforge.llm.ordering import next_in_order
from nerforge.llm.sharding import interleave_shards


@pytest.fixture(scope="module")
def rows(spark):
    sources = ["big"] * 300 + ["b"] * 60 + [None] * 33 + ["tiny"]
    data = [(i, source, "w " * (i % 40), "clash") for i, source in enumerate(sources)] + [(None, "b", None, None)] * 3 + [(1, "big", "w", "clash")] * 4
    return spark.createDataFrame(data, "doc_id long, source string, text string, shard string")


def test_shards_match_the_mixture(rows):
    got = interleave_shards(rows, 7).collect()
    assert interleave_shards(rows, 7).exceptAll(interleave_shards(rows.repartition(5), 7)).count() == 0
    slots, sources = defaultdict(list), defaultdict(Counter)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        sources[r["source"]][r["shard"]] += 1
    assert len(got) == rows.count() and sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(max(c[k] for k in range(7)) - min(c[k] for k in range(7)) <= 2 for c in sources.values())
    assert interleave_shards(rows.limit(0), 7).count() == 0


def plain_targets(sizes, weights, most):
    """Share the sum by weight; cap at most * size; share the excess again until none is above."""
    targets, capped = {}, set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        total = sum(w for s, w in weights.items() if s not in capped)
        targets = {s: most * sizes[s] if s in capped else left * weights[s] / total for s in sizes}
        over = {s for s in sizes if s not in capped and targets[s] > most * sizes[s]}
        if not over:
            return targets
        capped |= over


def test_mix_reaches_its_targets(rows):
    sized = rows.select("doc_id", "source", word_count().alias("size"), rows["shard"].alias("target"))
    got = mix_sources(sized, cycling_weights(sized), block_tokens=8).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] == r["repeats"] * r["size"] <= 3 * r["size"] and len(r["mix_shards"]) == r["repeats"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = plain_targets(sizes, {s: k % 3 + 1 for k, s in enumerate(order)}, 3)
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 40 + 3 * 8 for s in sizes) and len(got) == rows.count()
    assert mix_sources(sized.limit(0), cycling_weights(sized)).count() == 0


def test_quotas_are_those_of_highest_quotients(spark):
    targets = {"a": 5300.0, "b": 2400.0, "c": 2300.0, "d": 7.0, "e": 0.0}
    seats = Counter({s: 0 for s in targets})
    for _ in range(round(sum(targets.values()) / 100)):
        seats[max(targets, key=lambda s: (targets[s] / (2 * seats[s] + 1), s))] += 1
    got = block_quotas(spark.createDataFrame(list(targets.items()), "_stratum string, target double"), 100)
    assert {r["_stratum"]: r["blocks"] for r in got.collect()} == seats


def test_targets_with_every_source_capped(spark):
    sizes = spark.createDataFrame([("a", 10, 1.0), ("b", 1, 0.0)], "_stratum string, source_size long, weight double")
    assert {r["_stratum"]: r["target"] for r in source_targets(sizes, 3).collect()} == {"a": 11.0, "b": 0.0}


def test_next_key_wraps_around(spark):
    keys = [5, 900, 17, -3, 40, 41]
    got = next_in_order(spark.createDataFrame([(k,) for k in keys], "id long"), "id", "next").collect()
    falling = sorted(keys, reverse=True)
    assert {r["id"]: r["next"] for r in got} == dict(zip(falling, falling[1:] + falling[:1], strict=True))
