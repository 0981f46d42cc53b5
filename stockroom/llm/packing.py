"""Packing documents into sequences of a fixed number of tokens, best fit first.

Documents are cut only if they are longer than a sequence.  The pieces go, from
the longest to the shortest, to the fullest sequence that still has room.
Lengths are whole numbers up to the sequence length, so the sorted pieces and
the sorted gaps are runs of equal values: a sweep matches a whole run of pieces
with its successor among the runs of gaps, the piece of rank *r* with the gap of
rank *r*, updates the gaps and repeats.  The sweeps need the count of each
length, never the pieces; ranking the pieces and placing them is left to the
tasks that hold them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .scratch import Scratch
from .text import text_chunks, with_bytes
from .tokens import encoder


def match_runs(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Where pieces go: ``counts`` says how many there are of each length.

    Each row places the pieces of one ``length`` from ``rank`` on: ``per`` to a
    sequence, from sequence ``first`` and place ``at`` on.  There are at most a
    few rows for each pair of length and gap, whatever the number of pieces.
    """
    sizes: list[int] = []  # open gaps, ascending
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of (first sequence, sequences)
    opened, rows = 0, []

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                insort(sizes, gap)
                gaps[gap] = []
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-left // (size // length))
                leave(size, opened, new)
                opened += new
                continue
            gap = sizes[at]
            first, count = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            per = min(gap // length, left)
            used = min(count, left // per)
            rows.append((length, rank, per, first, size - gap))
            leave(gap - per * length, first, used)
            leave(gap, first + used, count - used)
            rank, left = rank + used * per, left - used * per
    return pd.DataFrame(rows, columns=["length", "rank", "per", "first", "at"])


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The token ids of each document and ``end_id``, in pieces of at most ``size``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers), and
    ``part`` and ``nth``: the task, and the piece's number among the task's
    pieces of this length.  A null text counts as empty.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in text_chunks(batches):
            tokens = [t + end for t in encoder(tokenizer)(batch.column("_text").to_pylist())]
            counts = np.array([-(-len(t) // (4 * size)) for t in tokens])
            doc = np.repeat(np.arange(len(tokens)), counts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            ids = [tokens[d][4 * size * p:4 * size * (p + 1)] for d, p in zip(doc.tolist(), piece.tolist())]
            lengths = [len(x) // 4 for x in ids]
            nth = []
            for n in lengths:
                nth.append(seen[n])
                seen[n] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * size),
                 pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()), pa.array(np.full(len(doc), part), pa.int32()),
                 pa.array(nth, pa.int64())],
                names=[id_col, "piece", "start", "length", "ids", "part", "nth"])

    kind = docs.schema[id_col].dataType.simpleString()
    return with_bytes(docs, text_col, id_col).mapInArrow(
        run, f"{id_col} {kind}, piece int, start long, length long, ids binary, part int, nth long")


def best_fit(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with ``length``, ``part`` and ``nth``.

    The pieces of a sequence follow each other without gaps from offset 0.
    Sequences are numbered from 0.  ``part`` and ``nth`` are consumed.
    """
    parts = pieces.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranks = parts.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # <= size rows
    runs = match_runs(counts, size).sort_values(["length", "rank"])
    table = {name: runs[name].to_numpy(np.int64) for name in runs}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.searchsorted(table["length"], np.arange(size + 2))
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            row = np.empty(len(length), np.int64)
            for n in np.unique(length):
                own = length == n
                ranks = table["rank"][starts[n]:starts[n + 1]]
                row[own] = starts[n] + np.searchsorted(ranks, rank[own], side="right") - 1
            nth, per = rank - table["rank"][row], table["per"][row]
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(table["first"][row] + nth // per), pa.array(table["at"][row] + nth % per * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("part", "nth")]
    ranked = pieces.join(ranks, ["length", "part"]).select(*kept, (F.col("before") + F.col("nth")).alias("rank"))
    long = F.lit(0).cast("long")
    return ranked.mapInArrow(place, pieces.select(*kept, long.alias("sequence_id"), long.alias("offset")).schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096, id_col: str = "doc_id",
                   text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` and, with ``keep_ids``, the pieces' ``ids``.
    """
    pieces = token_pieces(docs, tokenizer, end_id, size, id_col, text_col)
    pieces = pieces.select(id_col, "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                           *["ids"] * keep_ids, "part", "nth")
    return best_fit(Scratch(docs.sparkSession, "pack_documents").store(pieces), size)
