"""Near-duplicate texts by SimHash fingerprints.

Each text gets a 64-bit fingerprint whose bits are the majority votes of its
shingles' hashes; texts whose fingerprints differ in a few bits are linked.
The comparison is exact.  Distinct fingerprints are dealt into tiles by their
number of set bits, and two tiles are compared only if those numbers differ by
no more than the radius, since each differing bit changes the number by one.
Inside a pair of tiles the same rule, applied to the four 16-bit parts, skips
most of the remaining comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .components import merge_labels, smallest_ids
from .scratch import Scratch
from .text import lower_words, text_chunks, with_bytes

#: Fingerprints in a tile, about.
TILE = 1 << 15
#: Comparisons made at once.
BLOCK = 1 << 21


def fingerprint(words: list[bytes], width: int = 3) -> int:
    """SimHash of the ``width``-word shingles, repeats included.

    Fewer words than ``width`` make one shingle; no words give zero.  A bit is
    set if it is set in more than half of the hashes.
    """
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), map(b" ".join, shingles)), "<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > hashes.size, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """``id_col`` and ``fingerprint``, a long that holds the 64 bits, for every row of ``docs``.

    A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            bits = [fingerprint(lower_words(t), width) for t in batch.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))],
                                             names=[id_col, "fingerprint"])

    schema = docs.select(id_col, F.lit(0).cast("long").alias("fingerprint")).schema
    return with_bytes(docs, text_col, id_col).mapInArrow(run, schema)


def _parts(values: np.ndarray) -> np.ndarray:
    """Set bits in each of the four 16-bit parts."""
    return np.bitwise_count(values.view("<u2").reshape(-1, 4)).astype(np.int16)


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``left`` and ``right`` of all pairs that differ in at most ``radius`` bits."""
    cells, cell_of = np.unique(_parts(right), axis=0, return_inverse=True)
    order = np.argsort(cell_of.ravel(), kind="stable")
    right, counts = right[order], np.bincount(cell_of.ravel(), minlength=len(cells))
    own_cells, own = np.unique(_parts(left), axis=0, return_inverse=True)
    own_order = np.argsort(own.ravel(), kind="stable")
    ends = np.cumsum(np.bincount(own.ravel(), minlength=len(own_cells)))
    for cell, start, end in zip(own_cells, [0, *ends[:-1]], ends):
        near = np.flatnonzero(np.repeat(np.abs(cells - cell).sum(axis=1) <= radius, counts))
        if near.size:
            step = max(1, BLOCK // near.size)
            for at in range(start, end, step):
                rows = own_order[at:min(at + step, end)]
                a, b = np.nonzero(np.bitwise_count(left[rows][:, None] ^ right[near][None, :]) <= radius)
                yield rows[a], order[near[b]]


def links(prints: DataFrame, radius: int = 3, tile: int = TILE) -> DataFrame:
    """Links ``u``-``v`` between distinct fingerprints that differ in at most ``radius`` bits.

    The links of a pair of tiles come as a spanning forest: they connect what
    all close pairs connect, with fewer rows than the tiles have fingerprints.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        first = rows["first"].to_numpy(bool)
        left = np.flatnonzero(first)
        right = left if first.all() else np.flatnonzero(~first)
        labels = np.arange(len(values))
        for a, b in close_pairs(values[left], values[right], radius):
            labels = merge_labels(labels, left[a], right[b])
        linked = np.flatnonzero(labels != np.arange(len(values)))
        return pd.DataFrame({"u": values[linked].view(np.int64), "v": values[labels[linked]].view(np.int64)})

    rows = prints.select("fingerprint", F.bit_count("fingerprint").alias("bits"))
    tiles = {r.bits: -(-r["count"] // tile) for r in rows.groupBy("bits").count().collect()}  # 65 rows at most
    if not tiles:
        return prints.select(F.col("fingerprint").alias("u"), F.col("fingerprint").alias("v"))
    number = F.create_map(*[F.lit(x) for item in tiles.items() for x in item])
    others = F.explode(F.filter(F.sequence(F.col("bits") - radius, F.col("bits") + radius),
                                lambda b: F.map_contains_key(number, b)))
    own, other = F.struct("bits", "tile"), F.struct(F.col("other").alias("bits"), F.col("other_tile").alias("tile"))
    dealt = (rows.withColumn("tile", F.pmod(F.xxhash64("fingerprint"), number[F.col("bits")]).cast("int"))
                 .withColumn("other", others)
                 .withColumn("other_tile", F.explode(F.sequence(F.lit(0), (number[F.col("other")] - 1).cast("int"))))
                 .select("fingerprint", F.least(own, other).alias("a"), F.greatest(own, other).alias("b"),
                         (own <= other).alias("first")))
    return dealt.groupBy("a", "b").applyInPandas(compare, "u long, v long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                    radius: int = 3) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id``, the smallest id that a text reaches by links.

    One row per row of ``docs``; other columns are ignored.  Null and empty
    texts share fingerprint zero and are linked like any others.  Copies
    collapse to one fingerprint before anything is compared, so a group of
    copies costs as much as one text.
    """
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    rows = scratch.store(fingerprints(docs, id_col, text_col, width))
    groups = rows.groupBy(F.col("fingerprint").alias("node")).agg(F.min(id_col).alias("first_id"))
    found = smallest_ids(groups, links(groups.select(F.col("node").alias("fingerprint")), radius), scratch)
    return (rows.join(found, rows["fingerprint"] == found["node"])
                .select(rows[id_col], rows["fingerprint"], found["component_id"]))


def first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` without near copies: of each group, one row with the smallest id stays; null ids come last.

    Rows with the same id are told apart by their texts, and of repeated rows one stays.
    """
    key = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    found = near_duplicates(docs.select(key.alias("_key"), F.col(text_col).alias("_body")), "_key", "_body", width, radius)
    first = Scratch(docs.sparkSession, "first_copies").store(
        found.filter("_key = component_id").groupBy(F.col("_key").alias("_first")).agg(F.count("*").alias("_rows")))
    # Repeated rows are few, so that hardly any text is shuffled to find them.
    once, again = (docs.join(first.filter(rows), key == first["_first"], "left_semi") for rows in ("_rows = 1", "_rows > 1"))
    return once.union(again.dropDuplicates([id_col, text_col]))
