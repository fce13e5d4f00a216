"""Near-duplicate documents by MinHash signatures in an LSH forest.

A document's signature holds the minimum of many hash functions over its word shingles.
Several orders of the signature are sorted; the neighbours of a document in an order share
the longest prefixes with it and are its candidates. Where many documents share a prefix,
neighbours agree to a greater depth, so dense regions are cut finer without any parameter.
Equal texts are one node from the start, and a group of any size gives one pair per node
and order, never all pairs. Candidates are confirmed on the full shingle sets, the best of
each document first; the others only if they would still join two components.

Copies of one text that were edited separately are often like that text but not like each
other. Where more documents share a prefix than are neighbours, the run's most central text
is therefore a candidate for all of them as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nerforge.llm.components import connected_components
from nerforge.llm.words import shingle_hashes, slices, word_hashes
from nerforge.session import stage

HASHES, ORDERS, DEPTH, STEP = 128, 24, 8, 5

#: Places up to which documents count as neighbours in an order.
REACH = 3

#: Signature values at the start of an order that candidates have in common.
LEAST_DEPTH = 4


def text_node(text: str) -> Column:
    """The node of a text: a 128-bit hash, equal for equal texts; null for null."""
    return F.unhex(F.md5(F.encode(F.col(text), "UTF-8")))


def _shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and their offsets."""
    hashes, offsets = shingle_hashes(*word_hashes(texts), words)
    sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.concatenate(([0], np.cumsum([len(s) for s in sets])))


def signatures(nodes: DataFrame, shingle_words: int, seed: int = 3) -> DataFrame:
    """Rows (all columns but text, n_shingles, signature); the signature is null without words."""
    draws = np.random.default_rng(seed)
    factors = draws.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    terms = draws.integers(1, 1 << 63, HASHES, dtype=np.uint64)
    kept = [f for f in nodes.schema if f.name != "text"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=1 << 20):
                items, offsets = _shingle_sets(part.column("text"), shingle_words)
                sizes = np.diff(offsets)
                full = np.flatnonzero(sizes)
                least = np.zeros((len(sizes), HASHES), ">u4")
                if len(full):
                    for k in range(HASHES):
                        least[full, k] = np.minimum.reduceat((items * factors[k] + terms[k]) >> np.uint64(32), offsets[:-1][full])
                packed = pa.array([row.tobytes() if n else None for row, n in zip(least, sizes, strict=True)], pa.binary())
                columns = [part.column(f.name) for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes, pa.int64()), packed],
                                                 [*[f.name for f in kept], "n_shingles", "signature"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return nodes.mapInArrow(sign, f"{schema}, n_shingles long, signature binary")


def forest_neighbours(signed: DataFrame, least_depth: int = LEAST_DEPTH) -> DataFrame:
    """Candidate pairs (a, b, depth): neighbours in any order that share a prefix of least_depth values or more.

    The orders are dealt out by ranges of (order, prefix, tie), so documents with equal
    prefixes spread over tasks as well; ties are broken differently in each order. Two neighbours that fall in different tasks in one
    order meet in another.
    """
    orders = F.transform(F.sequence(F.lit(0), F.lit(ORDERS - 1)), lambda t: F.struct(
        t.alias("tree"), F.substring(F.col("signature"), t * 4 * STEP + 1, F.lit(4 * DEPTH)).alias("prefix"), F.xxhash64(t, "node").alias("tie")))
    parts = int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trees = (signed.select("node", F.explode(orders).alias("t")).select("t.*", "node")
             .repartitionByRange(parts, "tree", "prefix", "tie").sortWithinPartitions("tree", "prefix", "tie"))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if last is None else [*last.to_batches(), batch]).combine_chunks()
            seen = 0 if last is None else last.num_rows
            last = table.slice(max(0, table.num_rows - REACH))
            tree = table.column("tree").to_numpy()
            prefix = np.frombuffer(b"".join(table.column("prefix").to_pylist()), ">u4").reshape(-1, DEPTH)
            node = table.column("node").combine_chunks()
            for k in range(1, REACH + 1):
                depth = np.cumprod(prefix[k:] == prefix[:-k], axis=1).sum(axis=1)
                near = np.flatnonzero((tree[k:] == tree[:-k]) & (depth >= least_depth) & (np.arange(len(depth)) + k >= seen))
                yield pa.RecordBatch.from_arrays([node.take(pa.array(near)), node.take(pa.array(near + k)), pa.array(depth[near], pa.int32())],
                                                 ["a", "b", "depth"])

    pairs = trees.mapInArrow(neighbours, "a binary, b binary, depth int")
    return (pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .agg(F.sum("depth").alias("depth")).filter("a <> b"))


def likely_among(rows: DataFrame, nodes: DataFrame, most_bits: int = 1 << 26) -> DataFrame:
    """The rows whose node is in ``nodes``, and a few others: a Bloom filter, so that other texts need no shuffle.

    The filter has 16 bits for each node up to ``most_bits``; beyond that more rows pass,
    and an exact join has to follow in any case.
    """
    bits = min(most_bits, 1 << max(10, (16 * nodes.count()).bit_length()))
    places = lambda column: np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2) & np.uint64(bits - 1)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.zeros(bits, bool)
        for batch in batches:
            flags[places(batch.column("node"))] = True
        packed = np.packbits(flags).view(np.int64)
        used = np.flatnonzero(packed)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(packed[used])], ["place", "bits"])

    filled = nodes.select("node").mapInArrow(fill, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toPandas()
    packed = np.zeros(bits // 64, np.int64)
    packed[filled["place"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    shared = rows.sparkSession.sparkContext.broadcast(packed)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.unpackbits(shared.value.view(np.uint8)).view(bool)
        for batch in batches:
            yield batch.filter(pa.array(flags[places(batch.column("node"))].all(axis=1)))

    return rows.filter("node IS NOT NULL").mapInArrow(choose, rows.schema)


def confirm(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have 100 * intersection >= percent * union."""
    sides = (pairs.select("a", "b").join(texts.select(F.col("node").alias("a"), F.col("text").alias("text")), "a")
             .join(texts.select(F.col("node").alias("b"), F.col("text").alias("other")), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=2 << 20):
                (one, at), (two, to) = (_shingle_sets(part.column(c), shingle_words) for c in ("text", "other"))
                common = np.array([len(np.intersect1d(one[at[i]:at[i + 1]], two[to[i]:to[i + 1]], assume_unique=True))
                                   for i in range(part.num_rows)])
                union = np.diff(at) + np.diff(to) - common
                good = pa.array((100 * common >= percent * union) & (union > 0))
                yield pa.RecordBatch.from_arrays([part.column("a").filter(good), part.column("b").filter(good)], ["a", "b"])

    return sides.select("a", "b", "text", "other").mapInArrow(compare, "a binary, b binary")


def central_pairs(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b, depth) of each text with the central text of every crowded run that it is in.

    A run holds the texts whose first STEP values in an order are equal; it is crowded if they
    are too many to be all neighbours. Its central text is the one whose runs hold most texts,
    over all orders. These prefixes make up nearly the whole signature, so hardly any text
    ties with the central one. depth counts the runs in which a pair meets; a text 80% like
    the central one misses it in every order once in 10,000 times.
    """
    runs = nodes.select("node", F.explode(F.transform(F.sequence(F.lit(0), F.lit(ORDERS - 1)), lambda t: F.xxhash64(
        t, F.substring(F.col("signature"), t * 4 * STEP + 1, F.lit(4 * STEP))))).alias("run"))
    # Aggregates are written first, so that the joins can split a run that holds many texts.
    crowded = stage(runs.groupBy("run").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > REACH + 1), "crowded")
    owned = stage(runs.join(crowded, "run").groupBy("node").agg(F.sum("size").alias("shared"), F.collect_list("run").alias("runs")), "runs")
    members = owned.select("node", "shared", F.explode("runs").alias("run"))
    centres = stage(members.groupBy("run").agg(F.max(F.struct("shared", "node")).alias("c")).select("run", F.col("c.node").alias("centre")), "centres")
    return (members.join(centres, "run").filter("node <> centre").groupBy(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
            .agg(F.count(F.lit(1)).alias("depth")))


def best_pairs(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) that are the deepest of one of their ends."""
    ends = pairs.select(F.struct("depth", "a", "b").alias("pair"), F.explode(F.array("a", "b")).alias("node"))
    return ends.groupBy("node").agg(F.max("pair").alias("pair")).select("pair.a", "pair.b").distinct()


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Rows (key, n_shingles, component_id, kept), one for every row of ``documents``.

    Two documents are linked if their sets of ``shingle_words`` long word runs (A-Z lower-cased;
    a shorter text is one run) have a Jaccard similarity of at least ``percent`` in a
    hundred. component_id is the smallest key reachable over links; kept marks that row.

    A null text, or one without words, has an empty set and links with nothing. Equal texts
    are linked whatever their number. A null key never names a component unless all keys of
    it are null; then component_id is null and kept is false. Repeated rows are all
    reported. An empty table gives an empty result.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("node", text_node("text"))
    signed = stage(signatures(rows, shingle_words), "signatures")
    nodes = signed.filter("signature IS NOT NULL").groupBy("node").agg(F.first("signature").alias("signature"))
    pairs = stage(forest_neighbours(nodes), "candidates")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    central = stage(central_pairs(likely_among(nodes, involved)), "central-pairs")
    # One row for each text before anything is joined, whatever the number of its copies.
    texts = likely_among(rows.select("node", "text"), involved).groupBy("node").agg(F.first("text").alias("text"))
    texts = stage(texts.join(involved, "node", "left_semi"), "candidate-texts")

    best = stage(best_pairs(pairs).unionByName(best_pairs(central)).distinct(), "best-pairs")
    component = connected_components(stage(confirm(best, texts, shingle_words, percent), "links"), "a", "b")
    of = lambda side: component.select(F.col("node").alias(side), F.col("component").alias(f"{side}_in"))
    apart = (pairs.unionByName(central).select("a", "b").distinct().join(best, ["a", "b"], "left_anti").join(of("a"), "a", "left").join(of("b"), "b", "left")
             .filter(F.coalesce("a_in", "a") != F.coalesce("b_in", "b")))
    links = confirm(apart, texts, shingle_words, percent).unionByName(component.select(F.col("node").alias("a"), F.col("component").alias("b")))
    component = connected_components(links, "a", "b")

    placed = (signed.drop("signature").join(component, "node", "left")
              .withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))))
    # Written first, so that the join below can split a component that holds many documents.
    named = stage(placed.filter("component IS NOT NULL").groupBy("component").agg(F.min("key").alias("component_id")), "components")
    return (placed.join(named, "component", "left")
            .select(F.col("key").alias(key), "n_shingles",
                    F.when(F.col("component").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False))))
