"""Token pieces and packed sequences: no gaps, nothing lost, close to the least number of sequences."""

from __future__ import annotations

import os
import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest

from nerforge.llm.packing import encoder, pack_sequences, plan_sequences, read_ranks, token_pieces, windows

TEXTS = ["Hello world.", None, "", "a" * 5000, "it's  \n\n two\x1c x\x85y  ", "ção é não " * 400, "<|endoftext|> stays text", "x\ty  z", "🙂🙂 ok " * 50, "Hello world."]


@pytest.fixture(scope="module")
def folder():
    found = os.environ.get("TOKENIZER_DIR")
    if not found:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return found


@pytest.fixture(scope="module")
def ranks(folder):
    return read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))


def test_pieces_hold_the_tokenizers_ids(spark, folder, ranks):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = spark.createDataFrame([(k if k else None, t, 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, piece int")
    pieces = defaultdict(list)
    for r in token_pieces(rows, ranks, 100).collect():
        assert r["length"] == len(r["ids"]) // 4 <= 100
        pieces[r["doc_id"]].append((r["piece"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
    for k, text in enumerate(TEXTS):
        found = sorted(pieces[k or None])
        whole = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum((ids for _, _, ids in found), []) == whole
        assert [p for p, _, _ in found] == list(range(-(-len(whole) // 100))) and all(len(ids) == 100 for _, _, ids in found[1:])
        assert all(whole[start:start + len(ids)] == ids for _, start, ids in found)


def test_windows_do_not_change_the_ids(ranks):
    encode = encoder(ranks).encode_ordinary
    for text in filter(None, TEXTS):
        text = text * 30
        parts = list(windows(text, 40))
        assert "".join(parts) == text and sum(map(encode, parts), []) == encode(text)


def fewest(lengths, capacity):
    """The least number of sequences, by trying all ways."""
    best = len(lengths)

    def place(k, left):
        nonlocal best
        if len(left) >= best:
            return
        if k == len(lengths):
            best = len(left)
            return
        for gap in set(left):
            if gap >= lengths[k]:
                rest = list(left)
                rest.remove(gap)
                place(k + 1, [*rest, gap - lengths[k]])
        place(k + 1, [*left, capacity - lengths[k]])

    lengths = sorted(lengths, reverse=True)
    place(0, [])
    return best


def test_plans_are_close_to_the_least():
    draw = random.Random(3)
    extra = 0
    for _ in range(150):
        lengths = [draw.randint(1, 30) for _ in range(draw.randint(0, 9))]
        plan = plan_sequences(Counter(lengths), 30)
        used = len({s + k for _, _, count, s, _, each in plan.tolist() for k in range(-(-count // each))})
        least = fewest(lengths, 30)
        assert used == least if all(3 * n > 30 for n in lengths) else used <= least + 1
        extra += used - least
    assert extra <= 5


def best_fit(lengths, capacity):
    """The number of sequences if each length, longest first, goes to the smallest gap that holds it."""
    gaps, used = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(gaps, length)
        used += at == len(gaps)
        insort(gaps, (gaps.pop(at) if at < len(gaps) else capacity) - length)
    return used


def test_sequences_have_no_gaps(spark):
    draw = random.Random(8)
    lengths = [1 + int(draw.random() ** 3 * 64) for _ in range(3000)] + [17] * 1500
    rows = spark.createDataFrame([(None if k % 9 == 0 else k // 2, n, "clash") for k, n in enumerate(lengths)], "doc_id long, length long, offset string")
    places = defaultdict(list)
    for r in pack_sequences(rows, 64).collect():
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sum(map(len, places.values())) == len(lengths)
    for found in places.values():
        found.sort()
        assert found[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(found, found[1:])) and sum(found[-1]) <= 64
    assert len(places) <= best_fit(lengths, 64)
    assert pack_sequences(rows.limit(0), 64).count() == 0
