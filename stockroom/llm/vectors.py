"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the vectors of a label again and again by their projection on
a random direction, near the middle and where the projections are sparse.
Vectors close to a split go to both sides, so that near neighbours seldom part.
Vectors that share a leaf of any tree are compared exactly.

A node is not split if it is small, or if most of its vectors lie so close
together that a split would send them to both sides: such a dense node, and any
node still large after the last level, is compared whole, in tiles.  No leaf is
ever cut short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import merge_labels, smallest_ids
from .scratch import Scratch

#: Quantiles between which a node may be split.
QUANTILES = [0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.75]


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors scaled to length one, in double precision; shorter ones are filled with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(sizes), int(sizes.max(initial=0))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def projections(vectors: DataFrame, trees: int, levels: int) -> DataFrame:
    """``key`` and ``at``: for each tree and level, the projection times the root of the dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit_rows(batch.column(1))
            ways = np.random.default_rng(rows.shape[1]).standard_normal((rows.shape[1], trees * levels))
            at = (rows @ ways).astype(np.float32)
            ends = np.arange(0, at.size + 1, at.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, at.ravel())],
                                             names=["key", "at"])

    return vectors.select("key", "vector").mapInArrow(run, "key long, at array<float>")


def leaves(vectors: DataFrame, scratch: Scratch, margin: float, trees: int, levels: int, leaf: int) -> DataFrame:
    """``key``, ``node`` and ``tiles`` for every leaf that a vector is in; ``tiles`` is about rows / ``leaf``."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    rows = (projections(vectors, trees, levels).join(vectors.select("key", "root"), "key")
            .select("key", "root", "at", tree.alias("tree"))
            .select("key", F.xxhash64("root", "tree").alias("node"),
                    F.slice("at", F.col("tree") * levels + 1, levels).alias("at")))
    done, open_rows = [], scratch.store(rows)
    for level in range(levels + 1):
        at = F.col("at")[min(level, levels - 1)]
        nodes = open_rows.groupBy("node").agg(
            F.count("*").alias("size"), F.percentile_approx(at, F.array(*map(F.lit, QUANTILES)), 1000).alias("q"))
        gaps = F.transform(F.sequence(F.lit(0), F.lit(len(QUANTILES) - 2)), lambda i: F.struct(
            (F.col("q")[i + 1] - F.col("q")[i]).alias("gap"), ((F.col("q")[i + 1] + F.col("q")[i]) / 2).alias("cut")))
        dense = F.col("q")[len(QUANTILES) - 1] - F.col("q")[0] < 2 * margin
        nodes = scratch.store(nodes.select(
            "node", F.ceil(F.col("size") / leaf).cast("int").alias("tiles"),
            F.when((F.col("size") > leaf) & ~dense & F.lit(level < levels), F.array_max(gaps)["cut"]).alias("cut")))
        placed = open_rows.join(nodes, "node")
        done.append(scratch.store(placed.filter("cut is null").select("key", "node", "tiles")))
        if nodes.filter("cut is not null").isEmpty():
            break
        sides = F.explode(F.filter(F.array(F.when(at < F.col("cut") + margin, 0), F.when(at >= F.col("cut") - margin, 1)),
                                   lambda side: side.isNotNull()))
        below = placed.filter("cut is not null").select("key", "node", "at", sides.alias("side"))
        after = scratch.store(below.select("key", F.xxhash64("node", "side").alias("node"), "at"))
        scratch.drop(open_rows)
        open_rows = after
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    return found


def _met_before(own: list[np.ndarray], other: list[np.ndarray], node: int) -> np.ndarray:
    """Which pairs share a leaf with a smaller id than ``node``, where they are counted."""
    ids = np.unique(np.concatenate([np.concatenate(own), np.concatenate(other)]))
    ids = ids[ids < node]

    def held(rows: list[np.ndarray]) -> np.ndarray:
        flat = np.concatenate(rows)
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        inside = flat < node
        table = np.zeros((len(rows), len(ids)), np.float32)
        table[row[inside], np.searchsorted(ids, flat[inside])] = 1
        return table

    return held(own) @ held(other).T > 0


def compare_leaf(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links found in one tile of a leaf: per vector the copies it is linked to, and a smaller linked key."""
    node, first = int(rows["node"].iloc[0]), rows["block"] == rows["a"]
    units = unit_rows(pa.array(rows["vector"]))
    keys, copies, held = rows["key"].to_numpy(), rows["copies"].to_numpy(), list(rows["nodes"])
    left = np.flatnonzero(first)
    same = len(left) == len(rows)
    right = left if same else np.flatnonzero(~first)
    if not left.size or not right.size:
        return pd.DataFrame({"u": keys[:0], "v": keys[:0], "n": copies[:0]})
    linked = units[left] @ units[right].T >= least
    linked &= ~_met_before([held[i] for i in left], [held[i] for i in right], node)
    if same:
        np.fill_diagonal(linked, False)
    counts = np.zeros(len(rows), np.int64)
    counts[left] = linked @ copies[right]
    if not same:
        counts[right] = linked.T @ copies[left]
    a, b = np.nonzero(linked)
    order = np.argsort(keys)
    place = np.argsort(order)
    roots = order[merge_labels(np.arange(len(rows)), place[left[a]], place[right[b]])][place]
    some = counts > 0
    return pd.DataFrame({"u": keys[some], "v": keys[roots][some], "n": counts[some]})


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least: float = 0.98, trees: int = 6, levels: int = 24, leaf: int = 1024) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for every row of ``table``.

    Vectors are linked if their labels are equal and their cosine is ``least``
    or more.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reached by links, and ``kept`` marks the
    row that has it.  A null label, or a vector that is null, empty, zero or
    holds null or non-finite values, links with nothing.  Vectors of different
    length are never linked.  Equal vectors are compared once and counted as
    often as they occur.
    """
    scratch = Scratch(table.sparkSession, "near_vectors")
    vector, label = F.col(vector_col), F.col(label_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = label.isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = table.select(F.col(id_col), F.when(valid, F.xxhash64(label, vector)).alias("key"),
                        F.xxhash64(label, F.size(vector)).alias("root"), vector.alias("vector"))
    vectors = scratch.store(rows.filter("key is not null").groupBy("key").agg(
        F.min(id_col).alias("first_id"), F.count("*").alias("copies"), F.first("root").alias("root"),
        F.first("vector").alias("vector")))

    # Two unit vectors at this cosine differ by a vector of this length; its projection has this deviation.
    margin = float(np.sqrt(2 - 2 * least))
    held = scratch.store(leaves(vectors, scratch, margin, trees, levels, leaf))
    inside = held.groupBy("key").agg(F.collect_set("node").alias("nodes"))
    block = F.pmod(F.xxhash64("key", "node"), F.col("tiles")).cast("int")
    tile = F.explode(F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(
        F.least("block", t).alias("a"), F.greatest("block", t).alias("b"))))
    dealt = (held.withColumn("block", block).withColumn("tile", tile)
                 .join(vectors.select("key", "copies", "vector").join(inside, "key"), "key")
                 .select("node", "tile.a", "tile.b", "block", "key", "copies", "vector", "nodes"))
    found = scratch.store(dealt.groupBy("node", "a", "b").applyInPandas(
        lambda part: compare_leaf(part, least), "u long, v long, n long"))

    counts = found.groupBy(F.col("u").alias("node")).agg(F.sum("n").alias("n"))
    groups = vectors.select(F.col("key").alias("node"), "first_id", "copies")
    classes = (smallest_ids(groups.select("node", "first_id"), found.select("u", "v"), scratch)
               .join(groups.select("node", "copies"), "node").join(counts, "node", "left"))
    links = F.coalesce(F.col("n"), F.lit(0)) + F.col("copies") - 1
    return (rows.select(id_col, "key").join(classes, F.col("key") == F.col("node"), "left")
                .select(id_col, F.coalesce(links, F.lit(0)).alias("n_links"),
                        F.coalesce("component_id", id_col).alias("component_id"))
                .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
