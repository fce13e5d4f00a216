"""Benchmark passages in training documents, found by greedy string tiling.

Every run of a few words of a benchmark item is a seed. A document that shares seeds with
an item is compared with it: the longest common run of words not yet marked is marked as a
tile, again and again, until no run of the least length is left. The share of the item's
words under tiles is its coverage. Tiles may lie in any order, so an item whose sentences
were moved around is found like one copied as it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nerforge.llm.words import BY_PUNCTUATION, shingle_hashes, slices, word_hashes

#: Pairs of equal seeds that are held at once.
PAIRS = 4_000_000

FOUND = "item_id long, coverage double, tiles int, item_words int, spans array<struct<start:int,words:int>>"


def tile(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles (place in item, place in text, words): longest first, none overlapping another on either side.

    Both arguments are seeds: hashes of each run of ``least`` words. A diagonal of equal
    seeds is a common run of words.
    """
    order = np.argsort(item, kind="stable")
    low, high = np.searchsorted(item[order], text, "left"), np.searchsorted(item[order], text, "right")
    counts = high - low
    j = np.repeat(np.arange(len(text)), counts)
    i = order[np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(len(j))]
    by = np.lexsort((i, j - i))
    i, j = i[by], j[by]
    breaks = np.flatnonzero((np.diff(j - i) != 0) | (np.diff(i) != 1)) + 1
    edges = np.concatenate(([0], breaks, [len(i)]))
    waiting = [(int(i[a]), int(j[a]), int(b - a) + least - 1) for a, b in zip(edges[:-1], edges[1:], strict=True) if b > a]
    in_item, in_text, tiles = np.zeros(len(item) + least, bool), np.zeros(len(text) + least, bool), []
    by_length: dict[int, list] = {}
    for run in waiting:
        by_length.setdefault(run[2], []).append(run)
    while by_length:
        length = max(by_length)
        for a, b, n in sorted(by_length.pop(length)):
            free = ~(in_item[a:a + n] | in_text[b:b + n])
            if free.all():
                in_item[a:a + n] = in_text[b:b + n] = True
                tiles.append((a, b, n))
                continue
            turns = np.flatnonzero(np.diff(np.concatenate(([0], free.astype(np.int8), [0]))))
            for s, e in zip(turns[::2], turns[1::2], strict=True):
                if e - s >= least:
                    by_length.setdefault(int(e - s), []).append((a + int(s), b + int(s), int(e - s)))
    return tiles


def tile_long(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """``tile`` with bounded memory for texts that repeat a seed of the item very often.

    Above PAIRS pairs of equal seeds the text is tiled in windows, which overlap by the length
    of the item. A run that reaches the end of its window is left to the next one, which holds
    it whole. What is marked stays marked.
    """
    seeds, times = np.unique(item, return_counts=True)
    at = np.minimum(np.searchsorted(seeds, text), len(seeds) - 1)
    pairs = np.cumsum(np.where(seeds[at] == text, times[at], 0))
    if pairs[-1] <= PAIRS:
        return tile(item, text, least)
    item, tiles, start = item.copy(), [], 0
    reach = len(item) + least
    while start < len(text) and item.any():
        end = max(start + 2 * reach, int(np.searchsorted(pairs, (pairs[start - 1] if start else 0) + PAIRS)))
        words = min(end, len(text)) - start + least - 1
        found = [t for t in tile(item, text[start:end], least) if end >= len(text) or t[1] + t[2] < words]
        tiles += [(a, b + start, n) for a, b, n in found]
        for a, _, n in found:
            # No text has this seed, so the marked words are out.
            item[max(0, a - least + 1):a + n] = 0
        last = max((start + b + n for _, b, n in found), default=0)
        start = max(last, end - reach) if end < len(text) else end
    return tiles


def may_cover(item: np.ndarray, text: np.ndarray, least: int, coverage: float) -> bool:
    """Whether the item's seeds that the text has at all hold enough of the item's words."""
    there = np.zeros(len(item) + least, np.int64)
    places = np.flatnonzero(np.isin(item, text))
    np.add.at(there, places, 1)
    np.add.at(there, places + least, -1)
    return np.count_nonzero(np.cumsum(there)) / (len(item) + least - 1) >= coverage


def _blocks(benchmark: DataFrame, most: int) -> Iterator[pa.Table]:
    """The benchmark in blocks of at most ``most`` bytes of text, read one by one."""
    ids, texts, size = [], [], 0
    for row in benchmark.toLocalIterator():
        if ids and size + len(row["text"]) > most:
            yield pa.table({"id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())})
            ids, texts, size = [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
    if ids:
        yield pa.table({"id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())})


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      seed_words: int = 5, coverage: float = 0.5, block_bytes: int = 8 << 20) -> DataFrame:
    """Rows (key, item_id, coverage, tiles, item_words, spans) for each document that holds an item.

    ``benchmark`` has item_id and text. Words are runs of letters and digits, A-Z lower-cased.
    A pair is reported if at least ``coverage`` of the item's words are under tiles of
    ``seed_words`` words or more; spans are the tiles' places in the document, in words.
    An item with fewer words than a seed is one seed and has to occur whole.

    The benchmark is sent to the tasks in blocks of ``block_bytes`` of text, with one pass
    over the documents for each, so its size is not limited. Documents and items without
    text or words give no row; repeated rows are reported each; an empty table on either
    side gives an empty result.
    """
    rows = documents.select(F.col(key).alias("_key"), F.col(text).alias("text"))
    kind = rows.schema["_key"].dataType.simpleString()
    found = rows.sparkSession.createDataFrame([], f"_key {kind}, {FOUND}")
    for block in _blocks(benchmark.select("item_id", "text").filter("text IS NOT NULL"), block_bytes):
        hashes, offsets = word_hashes(block.column("text").combine_chunks(), BY_PUNCTUATION)
        found = found.unionByName(_find(rows, kind, block.column("id").to_pylist(), hashes, offsets, seed_words, coverage))
    return found.withColumnRenamed("_key", key)


def _find(rows: DataFrame, kind: str, ids: list, hashes: np.ndarray, offsets: np.ndarray, seed_words: int, coverage: float) -> DataFrame:
    counts = np.diff(offsets)
    lengths = sorted({min(int(n), seed_words) for n in counts if n})
    shared = rows.sparkSession.sparkContext.broadcast((ids, hashes, offsets))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, item_words, item_offsets = shared.value
        sizes = np.diff(item_offsets)
        seeds = {}
        for n in lengths:
            every, at = shingle_hashes(item_words, item_offsets, n)
            mine = np.flatnonzero(np.minimum(sizes, seed_words) == n)
            owner = np.repeat(np.arange(len(sizes)), np.diff(at))
            chosen = np.isin(owner, mine)
            order = np.argsort(every[chosen], kind="stable")
            seeds[n] = every, at, every[chosen][order], owner[chosen][order]
        for batch in batches:
            out = []
            for part in slices(batch):
                words, bounds = word_hashes(part.column("text"), BY_PUNCTUATION)
                for n, (every, at, seed, owner) in seeds.items():
                    runs, places = shingle_hashes(words, bounds, n)
                    slot = np.minimum(np.searchsorted(seed, runs), len(seed) - 1)
                    hits = np.flatnonzero(seed[slot] == runs)
                    for doc in np.unique(np.searchsorted(places, hits, "right") - 1):
                        if bounds[doc + 1] - bounds[doc] < n:
                            continue
                        text = runs[places[doc]:places[doc + 1]]
                        low, high = np.searchsorted(seed, text, "left"), np.searchsorted(seed, text, "right")
                        items = np.unique(np.concatenate([owner[a:b] for a, b in {*zip(low.tolist(), high.tolist(), strict=True)} if b > a]))
                        for item in items:
                            own = every[at[item]:at[item + 1]]
                            if not may_cover(own, text, n, coverage):
                                continue
                            tiles = tile_long(own, text, n)
                            share = sum(t[2] for t in tiles) / sizes[item]
                            if share >= coverage:
                                out.append({"_key": part.column("_key")[int(doc)].as_py(), "item_id": names[item], "coverage": float(share),
                                            "tiles": len(tiles), "item_words": int(sizes[item]),
                                            "spans": [{"start": b, "words": m} for _, b, m in sorted(tiles, key=lambda t: t[1])]})
            spans = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32())]))
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("_key", batch.schema.field("_key").type), ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32()),
                ("item_words", pa.int32()), ("spans", spans)]))

    return rows.mapInArrow(search, f"_key {kind}, {FOUND}")
