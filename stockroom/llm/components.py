"""Connected components of links that are spread over a cluster.

Alternating large and small stars (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): each step points nodes at the smallest neighbour
known, and a number of steps that grows with the logarithm of the longest path
leaves one star per component.  No node's neighbours are gathered: steps are
minimum aggregates, which combine before the shuffle, and joins.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of ``left[i]`` and ``right[i]``; each node's label is the smallest node of its group."""
    while left.size:
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(above := labels[labels], labels):
            labels = above
    return labels


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.filter("v > u").join(least, "u")
                .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for links ``u``-``v`` of longs.

    Roots and nodes without links have no row.  Repeated links and links of a
    node with itself change nothing.
    """
    mark = [F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")]
    stars = scratch.store(edges.filter("u != v").select("u", "v").distinct())
    seen = stars.agg(*mark).first()
    while seen.n:
        after = scratch.store(_small_star(_large_star(stars)))
        scratch.drop(stars)
        stars, before, seen = after, seen, after.agg(*mark).first()
        if seen == before:
            break
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))


def smallest_ids(groups: DataFrame, edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component_id``: the smallest ``first_id`` among all nodes that it reaches.

    ``groups`` has a row for each ``node`` with its ``first_id``.
    """
    found = scratch.store(connected_components(edges, scratch))
    members = found.union(found.select(F.col("root").alias("node"), "root").distinct())
    ids = members.join(groups, "node").groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = scratch.store(members.join(ids, "root").select("node", "component_id"))
    return (groups.join(linked, "node", "left")
                  .select("node", F.coalesce("component_id", "first_id").alias("component_id")))
