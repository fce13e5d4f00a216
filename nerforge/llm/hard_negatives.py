"""Hard negatives: rows of another class that score close below an anchor's positives.

Scores are exact integers, though the products run in single precision. Components are
taken modulo several small primes, so that every sum of products stays below 2**24, where
float32 is exact; each prime gives one matrix product, and Chinese remaindering joins the
remainders to the signed score.

Vectors are packed into blocks. Every block of anchors meets every block of rows in one task,
which returns only the best of the block; the best of all blocks are merged by anchor. A first
pass finds the positives, a second one the negatives within the window that each sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nerforge.session import stage

#: Primes below 256, largest first. Remainders lie between -125 and 125, so 1,024 products sum to less than 2**24.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199, 197)
INNER = 1024

#: Vectors in a block, and bytes of them at most (one vector at least).
ANCHORS, ROWS, BLOCK_BYTES = 512, 4096, 4 << 20

#: Squared length from which a vector's scores might not fit into 64 bits.
TOO_LONG = float(1 << 62)

NONE = np.iinfo(np.int64).min


def remainder(values: np.ndarray, prime: int) -> np.ndarray:
    """The remainders nearest to zero, in place."""
    values -= np.rint(values * values.dtype.type(1 / prime)) * values.dtype.type(prime)
    return values


def exact_scores(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The inner products of all rows of two int32 matrices, as int64.

    The primes' product exceeds four times the largest possible score, so that a remainder
    rounded to the wrong side of half a prime still leads to the right score.
    """
    norms = [np.sqrt(np.einsum("ij,ij->i", m, m, dtype=np.float64).max(initial=0)) for m in (one, other)]
    used, product = [], 1
    while product <= 4 * (norms[0] * norms[1] + 1):
        used.append(PRIMES[len(used)])
        product *= used[-1]
    digits = []
    for k, prime in enumerate(used):
        small = [remainder(m.astype(np.float64), prime).astype(np.float32) for m in (one, other)]
        rest = np.zeros((len(one), len(other)), np.float32)
        for at in range(0, one.shape[1], INNER):
            rest += remainder(small[0][:, at:at + INNER] @ small[1][:, at:at + INNER].T, prime)
        # What the digits so far leave, divided by the primes before: the next digit of the score.
        weight = 1
        for digit, before in zip(digits, used, strict=False):
            rest -= digit * np.float32(weight)
            rest = remainder(rest, prime)
            weight = weight * before % prime
        digits.append(remainder(rest * np.float32(pow(weight, -1, prime)), prime) if k else remainder(rest, prime))
    total, weight = np.zeros((len(one), len(other)), np.int64), 1
    for digit, prime in zip(digits, used, strict=True):
        # Where the last weight exceeds 64 bits, the sum still comes out right modulo 2**64.
        total += digit.astype(np.int64) * np.array(weight % (1 << 64), np.uint64).astype(np.int64)
        weight *= prime
    return total


def first_largest(scores: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each row's largest scores, one after the other; the first of equal ones. Changes ``scores``."""
    rows = np.arange(len(scores))
    for _ in range(min(most, scores.shape[1])):
        best = scores.argmax(axis=1)
        there = scores[rows, best] != NONE
        yield rows[there], best[there]
        scores[rows, best] = NONE


def pack_vectors(rows: DataFrame, most: int) -> DataFrame:
    """Blocks (size, ids, labels, vectors) of rows (id, label, vector), each in order of id; of rows that share an id, the first.

    Rows that share an id have to be in one partition.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            ids, labels, sizes = (batch.column(c).to_numpy() for c in ("id", "label", "size"))
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            starts = np.concatenate(([0], np.cumsum(sizes)))
            new = ids != np.concatenate((ids[:1] - 1 if last is None else [last], ids[:-1])) if len(ids) else np.empty(0, bool)
            last = ids[-1] if len(ids) else last
            for size in np.unique(sizes[new]):
                chosen = np.flatnonzero(new & (sizes == size))
                step = max(1, min(most, BLOCK_BYTES // (4 * int(size))))
                for at in range(0, len(chosen), step):
                    part = chosen[at:at + step]
                    block = np.floor(256 * values[starts[part][:, None] + np.arange(size)])
                    fits = np.einsum("ij,ij->i", block, block) < TOO_LONG
                    part, block = part[fits], block[fits].astype("<i4")
                    if len(part):
                        yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), *(pa.array([x.astype(t).tobytes()], pa.binary()) for x, t in ((ids[part], "<i8"), (labels[part], "<i8"), (block, "<i4")))],
                                                         ["size", "ids", "labels", "vectors"])

    return (rows.withColumn("size", F.size("vector")).sortWithinPartitions("id", "label", "vector")
            .mapInArrow(pack, "size int, ids binary, labels binary, vectors binary"))


def in_blocks(anchors: DataFrame, rows: DataFrame, choose: Callable[..., Iterator[list[np.ndarray]]], fields: str) -> DataFrame:
    """``choose`` for every block of anchors with every block of rows.

    The blocks of rows are dealt to numbered places, and each block of anchors is sent to all
    of these, so that the blocks meet in an ordinary join. It is a merge join: written blocks
    look small enough to broadcast, but unpacked and repeated for each place they are not.
    """
    places = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["ids", "labels", "vectors"]
    sent = anchors.select("size", F.explode(F.sequence(F.lit(0), F.lit(places - 1))).alias("place"), *[F.col(c).alias(f"anchor_{c}") for c in anchors.columns if c != "size"])
    # The right side waits in memory: the blocks of one place, which more places make smaller.
    pairs = sent.join(rows.withColumn("place", F.pmod(F.xxhash64("ids"), F.lit(places)).cast("int")).hint("merge"), ["size", "place"]).drop("place")
    output = [f.split()[0] for f in fields.split(", ")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, vectors, anchor_ids, anchor_labels, anchor_vectors = (
                    np.frombuffer(row[f"{side}{c}"], "<i4" if c == "vectors" else "<i8") for side in ("", "anchor_") for c in names)
                scores = exact_scores(anchor_vectors.reshape(-1, row["size"]), vectors.reshape(-1, row["size"]))
                for columns in choose(scores, ids, labels, anchor_ids, anchor_labels, row):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], output)

    return pairs.mapInArrow(score, fields)


def best_of(found: DataFrame, group: list[str], score: str, key: str, most: int) -> DataFrame:
    """The first ``most`` rows of each group, highest score first, then smallest key, with their rank."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), key)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` says which rows are anchors. An anchor's positives are the ``positives``
    other rows of its label that score highest with it; for each, the ``negatives`` best rows
    of other labels are returned that score from ``least`` to ``most`` percent of the
    positive's score. Scores are inner products of floor(256 * component); ties go to the
    smaller key. Key and label are whole numbers.

    Rows with a null key, label, vector or component, or with a component that is not finite,
    take no part, nor do vectors so long (2**31 after scaling) that their scores exceed 64
    bits. Of rows that share a key, the first by label and components counts. Vectors of
    different sizes don't meet. Anchors without positives or negatives give no rows.
    """
    rows = (vectors.withColumn("_anchor", F.coalesce(anchors, F.lit(False)))
            .select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), "_anchor")
            .filter("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0")
            .filter(F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))))
    blocks = stage(pack_vectors(rows.drop("_anchor").repartition("id"), ROWS), "vector-blocks")
    asked = rows.filter("_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*")
    queries = stage(pack_vectors(asked.coalesce(1 + rows.filter("_anchor").count() // ANCHORS), ANCHORS), "anchor-blocks")

    def same_label(scores, ids, labels, anchor_ids, anchor_labels, _):
        other = (anchor_labels[:, None] != labels) | (anchor_ids[:, None] == ids)
        open_scores = np.where(other, NONE, scores)
        for a, b in first_largest(open_scores, positives):
            yield [anchor_ids[a], ids[b], scores[a, b]]

    found = in_blocks(queries, blocks, same_label, "anchor_id long, positive_id long, positive_score long")
    chosen = stage(best_of(found, ["anchor_id"], "positive_score", "positive_id", positives), "positives")

    # Each block of anchors takes its own positives along: at most ``positives`` for each anchor.
    def longs(packed: bytes) -> np.ndarray:
        return np.frombuffer(packed, "<i8")

    def name_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("ids").to_pylist():
                ids = longs(packed)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array([packed[:8]] * len(ids), pa.binary())], ["anchor_id", "block"])

    owned = chosen.hint("merge").join(queries.select("ids").mapInArrow(name_anchors, "anchor_id long, block binary"), "anchor_id")
    windows = owned.groupBy("block").agg(F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("positives"))
    queries = queries.withColumn("block", F.substring("ids", 1, 8)).hint("merge").join(windows, "block").drop("block")

    def within_window(scores, ids, labels, anchor_ids, anchor_labels, row):
        scores = np.where(anchor_labels[:, None] == labels, NONE, scores)
        pairs = np.array([[p["anchor_id"], p["positive_id"], p["positive_score"]] for p in row["anchor_positives"]], np.int64)
        pairs = pairs[np.lexsort((pairs[:, 1], -pairs[:, 2], pairs[:, 0]))]
        at = np.searchsorted(anchor_ids, pairs[:, 0])
        turn = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
        whole, part = np.divmod(pairs[:, 2], 100)
        low, high = least * whole - -least * part // 100, most * whole + most * part // 100
        for k in range(turn.max(initial=-1) + 1):
            anchor, positive, score = pairs[turn == k].T
            there = scores[at[turn == k]]
            there[(there < low[turn == k][:, None]) | (there > high[turn == k][:, None])] = NONE
            kept = there.copy()
            for a, b in first_largest(there, negatives):
                yield [anchor[a], positive[a], ids[b], score[a], kept[a, b]]

    found = in_blocks(queries, blocks, within_window, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return best_of(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
