"""Near duplicates, components, fingerprints and benchmark passages against brute-force versions."""

from __future__ import annotations

import math
import random
import re
import struct
from collections import Counter
from functools import reduce
from itertools import groupby

import numpy as np
import xxhash

from nerforge.llm import decontamination
from nerforge.llm.components import connected_components
from nerforge.llm.decontamination import benchmark_overlap, tile, tile_long
from nerforge.llm.fingerprints import add_fingerprint, band_lexicon, likeness
from nerforge.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string"


def grouped(nodes, links):
    """Smallest reachable node of each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


def test_components_match_a_walk(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(400, 470)] + [(500, k) for k in range(501, 600)]
    got = connected_components(spark.createDataFrame([*links, (None, 3), (9, 9), links[0]], "a long, b long"), "a", "b")
    least = grouped({n for link in links for n in link}, links)
    assert {r["node"]: r["component"] for r in got.collect()} == {n: c for n, c in least.items() if n != c}


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(400))
    texts = [None, "", " \n", "one", "One", "one two", "É x", "é x", "long " * 50000]
    for _ in range(40):
        base = [word() for _ in range(rng.randrange(20, 120))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(8)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [texts[20]] * 60
    for length in (2, 5):
        sets = [shingles(t, length) for t in texts]
        links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
        least = grouped(range(len(sets)), links)
        got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), SCHEMA), shingle_words=length)
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got.collect()} == {
            i: (len(s), least[i], least[i] == i) for i, s in enumerate(sets)}


def test_separately_edited_copies_join_their_original(spark):
    rng = random.Random(9)
    base = [f"w{k}" for k in range(100)]
    texts = [base]
    for k in range(2000):
        copy = list(base)
        for place in rng.sample(range(100), 2):
            copy[place] = f"new{k}-{place}"
        texts.append(copy)
    original = shingles(" ".join(base), 5)
    near = [k for k, t in enumerate(texts) if 100 * len(original & (own := shingles(" ".join(t), 5))) >= 80 * len(original | own)]
    got = near_duplicates(spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], SCHEMA))
    component = {r["doc_id"]: r["component_id"] for r in got.collect()}
    assert len(near) > 1900 and {component[k] for k in near} == {0}


def test_near_duplicates_with_odd_keys(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, None), (None, "only here and without key")]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"]), r["kept"]) for r in got) == [
        ("4", "4", True), ("4", "4", True), ("None", "4", False), ("None", "None", False), ("None", "None", False)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fingerprints_follow_edits(spark):
    rng = random.Random(6)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = [" ".join(rng.sample(vocabulary, 30)) for _ in range(120)]
    edited = " ".join(texts[0].split()[:27] + ["new", "words", "here"])
    docs = spark.createDataFrame([*enumerate(texts), (200, texts[0]), (201, edited), (202, None), (203, ""), (204, "unheard"), (None, "w1")], SCHEMA)
    lexicon = band_lexicon(docs)
    marked = add_fingerprint(docs, lexicon)
    marks = {r["doc_id"]: r["marks"] for r in marked.collect()}
    assert marks[0] == marks[200] and marks[202] == marks[203] != marks[204] and all(marks.values())
    near = (marked.filter("doc_id = 0").selectExpr("marks AS a").join(marked.filter("doc_id > 0").selectExpr("doc_id", "marks AS b"))
            .select("doc_id", likeness("a", "b").alias("near")))
    near = {r["doc_id"]: r["near"] for r in near.collect()}
    assert near[200] == 1 > near[201] > 0.5 > max(near[k] for k in range(1, 120))
    assert add_fingerprint(docs.limit(0), band_lexicon(docs.limit(0))).count() == 0


def test_fingerprints_equal_a_plain_version(spark):
    """Marks from the terms of each text, one after the other, as the module describes them."""
    rng = random.Random(12)
    texts = [" ".join(f"W{int(rng.random() ** 2 * 400)}" for _ in range(rng.randrange(1, 80))) for _ in range(150)] + ["", None, "only here", "É é Ça"]
    docs = spark.createDataFrame([*enumerate(texts)], SCHEMA)
    code = lambda word: xxhash.xxh64(word.encode(), 42).intdigest()
    chain = lambda codes: reduce(lambda seed, c: xxhash.xxh64(struct.pack("<Q", c), seed).intdigest(), codes, 42)
    signed = lambda codes: sorted(codes, key=lambda c: c - (c >> 63 << 64))
    terms = [{code(w) for w in (t or "").lower().split()} for t in texts]
    lexicon = {c for c, n in Counter(c for own in terms for c in own).items() if 1.5 <= math.log(len(texts) / n) <= 4.5}
    got = {r["doc_id"]: r["marks"] for r in add_fingerprint(docs, band_lexicon(docs)).collect()}
    for k, own in enumerate(terms):
        marks = []
        for subset, codes in groupby(signed(own & lexicon), key=lambda c: c >> 57):
            marks.append(subset * 65536 + (reduce(lambda h, c: chain([h, c]), codes, 0) & 65535))
        assert sorted(got[k]) == sorted(marks) if marks else len(got[k]) == 1 and got[k][0] >> 16 == 128


def test_repeated_words_are_tiled_in_windows(monkeypatch):
    item, text = np.full(996, 7, np.uint64), np.full(400_000, 7, np.uint64)
    text[5000:5400] = np.arange(100, 500)
    assert sum(n for _, _, n in tile_long(item, text, 5)) == 1000
    item, noise = np.arange(1, 301, dtype=np.uint64), np.arange(1000, 9000, dtype=np.uint64)
    text = np.concatenate([noise[:3000], item[150:], noise[3000:], item[:150], item[:20]])
    words = lambda tiles: sum(n for _, _, n in tiles)
    whole = words(tile(item, text, 5))
    monkeypatch.setattr(decontamination, "PAIRS", 40)
    assert words(tile_long(item, text, 5)) == whole == 304


def tiled(item, text, least):
    """Greedy string tiling by trying all places: words of the item under tiles."""
    free_a, free_b, covered = [True] * len(item), [True] * len(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and free_a[i + n] and free_b[j + n] and item[i + n] == text[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return covered
        covered += n
        free_a[i:i + n] = free_b[j:j + n] = [False] * n


def test_benchmark_passages_match_plain_tiling(spark):
    rng = random.Random(7)
    words = lambda n: [f"t{rng.randrange(60)}" for _ in range(n)]
    items = [words(rng.randrange(3, 40)) for _ in range(12)]
    docs = []
    for k in range(60):
        text = words(rng.randrange(60))
        item = items[k % 12]
        cut = rng.randrange(len(item))
        docs.append(text[:20] + rng.choice([item, item[cut:] + ["x"] + item[:cut], item[:cut], []]) + text[20:])
    expected = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            share = tiled(item, doc, min(5, len(item))) / len(item)
            if share >= 0.5:
                expected[d, i] = round(share, 6)
    rows = [*((d, ", ".join(doc).upper()) for d, doc in enumerate(docs)), (900, None), (901, ""), (902, "t1 " * 90000)]
    benchmark = spark.createDataFrame([*((i, " ".join(item)) for i, item in enumerate(items)), (99, None), (98, "")], "item_id long, text string")
    for block in (8 << 20, 300):
        found = benchmark_overlap(spark.createDataFrame(rows, SCHEMA), benchmark, block_bytes=block)
        got = {(r["doc_id"], r["item_id"]): round(r["coverage"], 6) for r in found.collect() if r["doc_id"] < 900}
        assert got == expected
    assert benchmark_overlap(spark.createDataFrame([], SCHEMA), benchmark).count() == 0
    assert benchmark_overlap(spark.createDataFrame(rows, SCHEMA), benchmark.limit(0)).count() == 0
