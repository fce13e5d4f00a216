"""Documents as token pieces, packed into as few fixed-length sequences as can be.

How a set of lengths packs depends only on how many pieces have each length, so the plan is
made on that histogram, which has at most one entry for each length up to the capacity. The
pieces then look up their place by their rank among those of equal length. Pieces above a
third of the capacity go first: at most two of them fit into a sequence, so each largest one
is matched with the largest other that fits beside it. Shorter pieces then fill the gaps,
longest first, each the smallest gap that holds it.
"""

from __future__ import annotations

import base64
import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nerforge.llm.ordering import bucket_count, bucket_of, running_total
from nerforge.session import stage

#: How a byte-level tokenizer parts a text before it merges bytes.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A text of any length is encoded in windows of about so many characters.
WINDOW = 1 << 20

#: No part reaches over white space that follows a letter, digit or underscore, so a text may be cut there.
CUT = re.compile(r"(?<=\w)(?=[ \n])")

END_OF_DOCUMENT = 0


def read_ranks(path: str) -> bytes:
    """A rank file: one token in base64 and its id for each line."""
    with open(path, "rb") as file:
        return file.read()


@cache
def encoder(ranks: bytes):
    import tiktoken

    found = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-bpe", pat_str=PARTS, mergeable_ranks=found, special_tokens={})


def windows(text: str, size: int = WINDOW) -> Iterator[str]:
    """The text in parts that are encoded alike alone and together."""
    start = 0
    while len(text) - start > size and (cut := CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def token_pieces(documents: DataFrame, ranks: bytes, capacity: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, piece, start, length, ids) for every document: its token ids, then END_OF_DOCUMENT.

    ids holds unsigned 32-bit numbers, little-endian. Only a document of more than
    ``capacity`` ids is cut; its first piece takes what full pieces leave. Null and empty
    texts are one piece with the closing id alone. Strings that name a special token are
    ordinary text. Repeated rows and null keys give pieces like all others.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks).encode_ordinary
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            pieces, held = [], 0
            for row, value in enumerate(batch.column("text")):
                found = array("I")
                for part in windows(value.as_py() or ""):
                    found.extend(encode(part))
                found.append(END_OF_DOCUMENT)
                bounds = [0, *range(len(found) % capacity or capacity, len(found), capacity), len(found)]
                pieces += [(row, number, a, b - a, found[a:b].tobytes()) for number, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                held += len(found)
                if held > WINDOW or row == batch.num_rows - 1:
                    owner, *columns = (pa.array(column, kind) for column, kind in zip(zip(*pieces), kinds, strict=True))
                    yield pa.RecordBatch.from_arrays([batch.column("key").take(owner), *columns], [key, "piece", "start", "length", "ids"])
                    pieces, held = [], 0

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, f"`{key}` {rows.schema['key'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first, count, sequence, offset, each): where pieces go, by length and rank.

    The pieces of ranks ``first`` to ``first + count - 1`` of a length fill sequences from
    ``sequence`` on, ``each`` to a sequence, side by side from ``offset``.
    """
    left, used = {n: c for n, c in counts.items() if c}, dict.fromkeys(counts, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    plan, sequence = [], 0

    def place(length: int, count: int, at: int, offset: int, each: int = 1) -> None:
        plan.append((length, used[length], count, at, offset, each))
        used[length] += count
        left[length] -= count

    def leave(gap: int, at: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((at, count))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        one = large[-1]
        fits = bisect_left(large, capacity - one + 1) - 1
        other = large[fits] if fits >= 0 else 0
        if other == one:
            count = left[one] // 2
            other = one if count else large[fits - 1] if fits else 0
        if other == one:
            place(one, 2 * count, sequence, 0, 2)
        elif other:
            count = min(left[one], left[other])
            place(one, count, sequence, 0)
            place(other, count, sequence, one)
        else:
            count = left[one]
            place(one, count, sequence, 0)
        leave(capacity - one - other, sequence, count)
        sequence += count
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            nearest = bisect_left(sizes, length)
            if nearest == len(sizes):
                leave(capacity, sequence, -(-left[length] // (capacity // length)))
                sequence += -(-left[length] // (capacity // length))
                continue
            gap = sizes[nearest]
            at, count = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[nearest]
            each = gap // length
            full = min(count, left[length] // each)
            if full:
                place(length, full * each, at, capacity - gap, each)
                leave(gap - each * length, at, full)
            rest = left[length] if full < count else 0
            if rest:
                place(length, rest, at + full, capacity - gap, rest)
                leave(gap - rest * length, at + full, 1)
            leave(gap, at + full + bool(rest), count - full - bool(rest))
    return np.array(plan, np.int64).reshape(-1, 6)


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset: the sequence of at most ``capacity`` tokens that holds a row, and its place there.

    Every row takes ``length`` places, from 1 to ``capacity``; the places of a sequence have
    no gaps between them. Equal rows are packed each by its own. An empty table stays empty.
    Columns named sequence_id and offset are replaced.
    """
    buckets = bucket_count(pieces.sparkSession)
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stage(pieces.select(F.struct(*kept).alias("row"), "length", F.xxhash64(*kept).alias("_h")).withColumn("_b", bucket_of("_h", buckets)), "pieces")
    # At most one row for each length up to the capacity.
    plan = plan_sequences({r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}, capacity)
    order = np.lexsort((plan[:, 1], plan[:, 0]))
    plan = plan[order]
    starts = plan[:, 0] << 44 | plan[:, 1]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            _, first, _, sequence, offset, each = plan[np.searchsorted(starts, length << 44 | rank, "right") - 1].T
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sequence + (rank - first) // each), pa.array(offset + (rank - first) % each * length)],
                                             ["row", "sequence_id", "offset"])

    ranked = running_total(rows, ["length"], "_b", ["_h"], F.lit(1), "_rank").select("row", "length", F.col("_rank").cast("long"))
    return ranked.mapInArrow(look_up, f"row {rows.schema['row'].dataType.simpleString()}, sequence_id long, offset long").select("row.*", "sequence_id", "offset")
