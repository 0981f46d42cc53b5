"""Mixing sources to target weights.

A source's documents are dealt into blocks by a keyed hash.  Each source draws
whole passes over its blocks and then single blocks, in a permuted order, until
its words come near its target.  A splitting tree divides the draws among
output shards: at each node the counts per source of one half follow a
multivariate hypergeometric distribution, so every shard gets a fair mix while
the sources' totals stay exact.  Each shard takes its own stretch of a source's
permuted draws, and is shuffled by itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeated; null comes last.
WEIGHTS = (5, 2, 1)
#: Times that a source may be repeated.
MOST = 3
#: Blocks of a source.
BLOCKS = 4096
#: Output shards, and the words of a shard beyond which there are more.
SHARDS, SHARD_WORDS = 64, 1 << 28


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most: float = MOST) -> dict[str | None, float]:
    """Each source's share of all words by weight, but at most ``most`` times its own.

    What a source can't take is shared among the others by weight, again and again.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    found: dict[str | None, float] = {}
    while len(found) < len(order):
        left = sum(sizes.values()) - sum(found.values())
        total = sum(weight[s] for s in order if s not in found)
        share = {s: left * weight[s] / total for s in order if s not in found}
        full = {s: float(most * sizes[s]) for s in share if share[s] > most * sizes[s]}
        found |= full or share
    return found


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Divide each source's draws among ``shards``: a row for each shard, whose columns add up to ``quotas``."""
    draw = np.random.default_rng(seed)
    out = np.zeros((shards, len(quotas)), np.int64)

    def split(start: int, end: int, counts: np.ndarray) -> None:
        if end - start == 1:
            out[start] = counts
            return
        middle = (start + end) // 2
        half = draw.multivariate_hypergeometric(counts, int(counts.sum()) * (middle - start) // (end - start), method="marginals")
        split(start, middle, half)
        split(middle, end, counts - half)

    split(0, shards, quotas.astype(np.int64))
    return out


def draw_blocks(blocks: pd.DataFrame, target: float, seed: int) -> pd.DataFrame:
    """Number the draws of one source's blocks; ``blocks`` has ``block`` and ``words``.

    Whole passes come first.  Of the rest, a block is drawn if it still fits in
    the target; the last deficit is closed by one more block if that comes nearer.
    """
    blocks = blocks.sort_values("block").iloc[np.random.default_rng(seed).permutation(len(blocks))]
    words = blocks["words"].to_numpy(np.int64)
    passes = int(target // max(1, words.sum()))
    rest, extra = target - passes * words.sum(), np.zeros(len(words), bool)
    for i, n in enumerate(words.tolist()):
        if n <= rest:
            extra[i] = n > 0
            rest -= n
    open_blocks = np.flatnonzero(~extra & (words > 0) & (words < 2 * rest))
    if open_blocks.size:
        extra[open_blocks[np.argmin(np.abs(words[open_blocks] - rest))]] = True
    nth = np.cumsum(extra) - 1
    draws = [[p * len(words) + i for p in range(passes)] + [passes * len(words) + int(nth[i])] * bool(extra[i])
             for i in range(len(words))]
    return pd.DataFrame({"block": blocks["block"], "draws": draws})


def mix_plan(docs: DataFrame, scratch: Scratch, block: Column, shards: int | None, seed: int, text_col: str,
             source_col: str) -> tuple[DataFrame, Column, int]:
    """The draws, the size of a document, and the number of shards.

    Draws have ``_source``, ``_block``, ``source_size``, ``target`` and
    ``shards``, one entry for each time taken.  Sources are few enough to list;
    all else stays in tables.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    blocks = scratch.store(docs.select(F.col(source_col).alias("source"), block.alias("block"), size.alias("size"))
                           .groupBy("source", "block").agg(F.sum("size").alias("words")))
    sizes = {r.source: r.n for r in blocks.groupBy("source").agg(F.sum("words").alias("n")).collect()}
    wanted = targets(sizes)

    def draw(part: pd.DataFrame) -> pd.DataFrame:
        source = part["source"].iloc[0]
        source = None if pd.isna(source) else source
        found = draw_blocks(part[["block", "words"]], wanted[source], seed)
        return found.assign(source=source, source_size=sizes[source], target=wanted[source])[
            ["source", "block", "source_size", "target", "draws"]]

    drawn = scratch.store(blocks.groupBy("source").applyInPandas(
        draw, "source string, block int, source_size long, target double, draws array<long>"))
    quotas = {r.source: r.n for r in drawn.groupBy("source").agg(F.sum(F.size("draws")).alias("n")).collect()}
    names = sorted(quotas, key=lambda s: (s is None, s or ""))
    shards = shards or max(SHARDS, -(-sum(sizes.values()) // SHARD_WORDS))
    parts = split_quotas(np.array([quotas[s] for s in names]), shards, seed) if names else np.zeros((shards, 0))
    ends = dict(zip(names, np.cumsum(parts, axis=0).T))

    @F.pandas_udf("array<int>")
    def shard_of(source: pd.Series, draws: pd.Series) -> pd.Series:
        return pd.Series([np.searchsorted(ends[None if pd.isna(s) else s], d, side="right") for s, d in zip(source, draws)])

    plan = drawn.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "source_size", "target",
                        shard_of("source", "draws").alias("shards"))
    return scratch.store(plan), size, shards


def _block(id_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(BLOCKS)).cast("int")


def mix_sources(docs: DataFrame, shards: int | None = None, seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often and where the mix takes each document.

    Returns ``id_col``, ``size`` (words; 0 for a null text), ``source_size``,
    ``target`` (words that its source should have in the mix) and ``shards``:
    the output shard for each time that the document is taken.  A null source is
    a source of its own.  The same documents and seed give the same mix.  By
    default the number of shards grows with the words.
    """
    scratch = Scratch(docs.sparkSession, "mix_sources")
    block = _block(id_col, seed)
    plan, size, _ = mix_plan(docs, scratch, block, shards, seed, text_col, source_col)
    rows = docs.select(F.col(id_col), F.col(source_col).alias("_s"), block.alias("_b"), size.alias("size"))
    return (rows.join(plan, F.col("_s").eqNullSafe(F.col("_source")) & (F.col("_b") == F.col("_block")))
                .select(id_col, "size", "source_size", "target", "shards"))


def mixed_documents(docs: DataFrame, shards: int | None = None, seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """The mixed documents with the columns of ``docs``, repeated as often as taken.

    Each shard is a partition, in a shuffled order of its own.
    """
    scratch = Scratch(docs.sparkSession, "mixed_documents")
    block = _block(id_col, seed)
    plan, _, shards = mix_plan(docs, scratch, block, shards, seed, text_col, source_col)
    plan = plan.select("_source", "_block", F.posexplode("shards").alias("_time", "_shard"))
    taken = docs.join(plan, docs[source_col].eqNullSafe(plan["_source"]) & (block == plan["_block"]))
    order = F.xxhash64(docs[id_col], plan["_time"], F.lit(seed))
    return (taken.repartitionById(shards, plan["_shard"]).sortWithinPartitions(order)
                 .select(*[docs[c] for c in docs.columns]))
