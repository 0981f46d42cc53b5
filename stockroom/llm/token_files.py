"""Token ids in Arrow files that training jobs map into memory.

A shard ``<name>.arrow`` is an Arrow IPC file whose record batches hold
sequences of equal length as fixed-size lists: ``input_ids`` (16 bits each if the
vocabulary allows it, else 32) and ``mask`` (one bit: true for a token, false for
the filling after the shard's last token).  Lists
of fixed size have no offsets, so sequence *i* lies at a known place and is read
without copying.  ``<name>.docs.arrow`` tells where each document starts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .scratch import Scratch
from .text import text_chunks, with_bytes
from .tokens import encoder

#: Sequences in a record batch.
ROWS = 512
FILES = "part int, file string, n_docs long, n_tokens long"


def _sequences(length: int, kind: type) -> pa.Schema:
    return pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])


def _index(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("id", id_type), ("start", pa.int64()), ("n_tokens", pa.int64())])


class ShardWriter:
    """Writes one shard; holds one record batch of tokens at most, besides the text at hand."""

    def __init__(self, folder: str, length: int, kind: type, id_type: pa.DataType):
        self.schema = _sequences(length, kind)
        self.length, self.total, self.docs = length, 0, 0
        self.name = uuid.uuid4().hex  # each attempt at a task has its own
        self.files, root = fs.FileSystem.from_uri(folder)
        self.files.create_dir(root)
        self.sinks = [self.files.open_output_stream(f"{root}/{self.name}{end}") for end in (".arrow", ".docs.arrow")]
        self.sequences = pa.ipc.new_file(self.sinks[0], self.schema)
        self.index = pa.ipc.new_file(self.sinks[1], _index(id_type))
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, ids: pa.Array, tokens: list[np.ndarray]) -> None:
        sizes = np.array([len(t) for t in tokens], np.int64)
        starts = self.total + np.cumsum(sizes) - sizes
        self.index.write_batch(pa.record_batch([ids, pa.array(starts), pa.array(sizes)], schema=_index(ids.type)))
        self.total += int(sizes.sum())
        self.docs += len(tokens)
        self.waiting += tokens
        self.n_waiting += int(sizes.sum())
        if self.n_waiting >= ROWS * self.length:
            self._write(self.n_waiting // self.length * self.length)

    def _write(self, count: int) -> None:
        flat = np.concatenate(self.waiting)
        self.waiting, self.n_waiting = [flat[count:].copy()], len(flat) - count
        self._batches(flat[:count], np.ones(count, bool))

    def _batches(self, flat: np.ndarray, mask: np.ndarray) -> None:
        step = ROWS * self.length
        for at in range(0, len(flat), step):
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x[at:at + step]), self.length) for x in (flat, mask)]
            self.sequences.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            flat = np.concatenate(self.waiting)
            rows = -(-len(flat) // self.length) * self.length
            mask = np.zeros(rows, bool)
            mask[:len(flat)] = True
            self._batches(np.concatenate([flat, np.zeros(rows - len(flat), flat.dtype)]), mask)
        for x in (self.sequences, self.index, *self.sinks):
            x.close()


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents in ascending order of ``id_col`` (nulls first) to shards below ``folder``.

    Each document's ids are followed by ``end_id``; a null text counts as empty.
    Returns a row for each shard: ``part`` (shards in this order hold the
    documents in order), ``file``, ``n_docs`` and ``n_tokens``.  Store the rows
    before use: each evaluation writes new shards.  Shards of lost attempts are
    in no row.  ``folder`` is a URI or an absolute path that all executors
    reach, in a store that ``pyarrow.fs`` opens.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = np.uint16 if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in text_chunks(batches):
            if writer is None:
                writer = ShardWriter(folder, length, kind, batch.column(1).type)
                part = batch.column(0)[0].as_py()
            tokens = encoder(tokenizer)(batch.column("_text").to_pylist())
            writer.add(batch.column(1), [np.frombuffer(t + end, "<u4").astype(kind) for t in tokens])
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([writer.name]), pa.array([writer.docs]), pa.array([writer.total])],
                names=["part", "file", "n_docs", "n_tokens"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (with_bytes(docs, text_col, F.col(id_col).alias("_id")).repartitionByRange(parts, "_id")
               .sortWithinPartitions("_id").select(F.spark_partition_id().alias("_part"), "_id", "_text"))
    return ordered.mapInArrow(run, FILES)


def read_tokens(shards: DataFrame, folder: str, id_col: str, id_type: str) -> DataFrame:
    """The documents of stored shards: ``id_col``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` holds the document's ids as little-endian unsigned 32-bit integers,
    cut from the sequences of its shard.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with files.open_input_file(f"{root}/{name}.docs.arrow") as docs_file, \
                        files.open_input_file(f"{root}/{name}.arrow") as tokens_file:
                    index = pa.ipc.open_file(docs_file)
                    stream = TokenReader(pa.ipc.open_file(tokens_file))
                    for i in range(index.num_record_batches):
                        docs = index.get_batch(i)
                        ids = [stream.take(n) for n in docs.column("n_tokens").to_pylist()]
                        starts = pa.array(docs.column("start").to_numpy() + before)
                        yield pa.RecordBatch.from_arrays([docs.column("id"), starts, docs.column("n_tokens"),
                                                          pa.array(ids, pa.binary())],
                                                         names=[id_col, "start", "n_tokens", "ids"])

    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = shards.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    spread = placed.repartition(int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")
    return spread.mapInArrow(run, f"{id_col} {id_type}, start long, n_tokens long, ids binary")


class TokenReader:
    """Reads the tokens of a shard one after another, a record batch at a time."""

    def __init__(self, sequences: pa.ipc.RecordBatchFileReader):
        self.sequences, self.next = sequences, 0
        self.rest = np.zeros(0, np.uint32)

    def take(self, count: int) -> bytes:
        parts = [self.rest[:count]]
        found = len(parts[0])
        self.rest = self.rest[count:]
        while found < count:
            batch = self.sequences.get_batch(self.next)
            self.next += 1
            flat = batch.column("input_ids").flatten().to_numpy().astype("<u4")
            parts.append(flat[:count - found])
            self.rest = flat[count - found:]
            found += len(parts[-1])
        return b"".join(p.tobytes() for p in parts)


def token_files(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Write the documents' token files below the shared checkpoint folder, then read them back."""
    scratch = Scratch(docs.sparkSession, "token_files")
    folder = f"{scratch.root}/shards"
    shards = scratch.store(write_tokens(docs, folder, tokenizer, end_id, length, id_col, text_col))
    return read_tokens(shards, folder, id_col, docs.schema[id_col].dataType.simpleString())
