"""Products that customers buy together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: Baskets whose items are counted at once.
PORTION = 512


def _shared_baskets(baskets: pa.ListArray, block: int, blocks: int, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each item of ``block``, the items that share ``least`` baskets with it at least, and how many they share.

    Items are numbers, and an item's block is the rest of its division by ``blocks``.
    """
    items, ends = baskets.flatten().to_numpy(), np.cumsum(baskets.value_lengths().to_numpy())
    starts = np.append(0, ends[:-1])
    own = np.flatnonzero(items % blocks == block)
    own = own[np.argsort(items[own], kind="stable")]
    inside = np.searchsorted(ends, own, side="right")
    size = int(items.max()) + 1
    cuts = np.flatnonzero(np.diff(items[own], prepend=-1))
    for first, last in zip(cuts, np.append(cuts[1:], len(own))):
        if last - first < least:
            continue
        item, counts = int(items[own[first]]), np.zeros(size, np.int64)
        for at in range(first, last, PORTION):
            counts += np.bincount(np.concatenate([items[starts[b]:ends[b]] for b in inside[at:min(at + PORTION, last)]]), minlength=size)
        counts[block:item + 1:blocks] = 0  # two items of one block meet once, and none meets itself
        found = np.flatnonzero(counts >= least)
        yield item, found, counts[found]


def parts_bought_together(sales: DataFrame, min_baskets: int = 10, blocks: int = 97) -> DataFrame:
    """Pairs of SKUs that share at least ``min_baskets`` baskets, compared with chance.

    A basket is what one customer ordered on one day, each SKU once.  ``lift`` is
    how many times more baskets hold both SKUs than if they were bought
    independently.  Rows without an order date are left out.

    No pair can be more frequent than its rarer SKU, so SKUs in fewer than
    ``min_baskets`` baskets go before any pairs are made.  A large basket has far
    more pairs than items, so no pairs are shuffled: the other SKUs are dealt into
    ``blocks``, each basket goes to the blocks of its items, and a
    task counts all pairs of one block.  Of two blocks, the one that has the other
    among the next half of all blocks, in a circle, counts their pairs.
    """
    blocks |= 1  # of an even number, two opposite blocks would both count
    checkpoint_root(sales.sparkSession)
    basket = ["customer_id", "order_date"]
    items = sales.where(F.col("order_date").isNotNull()).select(*basket, "sku_id").distinct()
    total = items.select(*basket).distinct().agg(F.count(F.lit(1))).scalar()
    block = F.pmod(F.xxhash64("sku_id"), F.lit(blocks)).cast("int")
    nth = F.row_number().over(Window.partitionBy("_block").orderBy("sku_id")) - 1
    frequent = (items.groupBy("sku_id").agg(F.count(F.lit(1)).alias("_n")).where((F.col("_n") >= min_baskets) & F.col("sku_id").isNotNull())
                     .withColumn("_block", block).select("sku_id", "_n", (nth * blocks + F.col("_block")).alias("_item")).checkpoint())
    baskets = (items.where(F.col("customer_id").isNotNull()).join(frequent.select("sku_id", "_item"), "sku_id")
                    .groupBy(*basket).agg(F.collect_list("_item").alias("_items")).where(F.size("_items") > 1))
    dealt = (baskets.select("_items", F.explode(F.array_distinct(F.transform("_items", lambda i: i % blocks))).alias("_block"))
                    .select("_block", F.filter("_items", lambda i: F.pmod(i - F.col("_block"), F.lit(blocks)) <= blocks // 2).alias("_items"))
                    .where(F.size("_items") > 1))

    def count(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        found = [(np.full(len(others), item), others, n) for item, others, n in
                 _shared_baskets(rows["_items"].combine_chunks(), key[0].as_py(), blocks, min_baskets)]
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["_x", "_y", "baskets"])

    pairs = dealt.groupBy("_block").applyInArrow(count, "_x long, _y long, baskets long")
    x, y = (frequent.select(F.col("_item").alias(c), F.struct("sku_id", "_n").alias(f"{c}_sku")) for c in ("_x", "_y"))
    a, b = F.least("_x_sku", "_y_sku"), F.greatest("_x_sku", "_y_sku")
    return (pairs.join(x, "_x").join(y, "_y").select(a.alias("a"), b.alias("b"), "baskets")
                 .select(F.col("a.sku_id").alias("sku_a"), F.col("b.sku_id").alias("sku_b"), "baskets",
                         F.col("a._n").alias("baskets_a"), F.col("b._n").alias("baskets_b"),
                         (F.col("baskets").cast("double") * total / (F.col("a._n").cast("double") * F.col("b._n"))).alias("lift")))
