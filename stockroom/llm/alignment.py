"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes, one at these places and the other at those.
Where tokens of both end at one byte, the text can be cut without splitting any
token.  The cuts are found by divide and conquer: a common end near the middle of
a stretch is located by bisecting the ends of either side in turn, and both halves
are searched in the same way.  A stretch without a cut is a leaf: its tokens form
a group that can only be matched as a whole.  All stretches of a level are searched
at once.

The tokens on both sides of a cut are linked.  A token that ends where another one
does holds the other's bytes as its own last ones, or the other way round, so there
are at most as many different links as all tokens have endings: a few hundred
thousand for vocabularies of 50,000, whatever the size of the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from .scratch import Scratch
from .text import text_chunks, with_bytes

#: Bytes that a byte-level vocabulary writes as themselves; the others follow from code point 256 on, in order.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space other than single spaces between words.
GAP = re.compile(r"\s\s|^\s|\s$")
LONG_GAP = re.compile(r"\s{1000}")
#: Words that are kept with their groups.
WORDS = 300_000
PROBE = " One  two,three\n\t4 five'll 67890\r\n ÉTÉ été 日本語 😀 unbelievable counterrevolutionaries "
ALIGNED = "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"


def read_models(folder: str | None = None) -> tuple[str, bytes]:
    """A byte-level tokenizer's JSON and a SentencePiece model, by default from the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


class ByteLevel:
    """A byte-level tokenizer of the tokenizers library; special tokens in a text are ordinary text.

    Where a token's id is also its rank among the merges, tiktoken gives the same
    ids several times faster.  It can't take long stretches of white space.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        others = [b for b in range(256) if b not in PRINTED]
        byte = {chr(b): b for b in PRINTED} | {chr(256 + i): b for i, b in enumerate(others)}
        self.tokens = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            self.tokens[i] = bytes(map(byte.__getitem__, token))
        special = self.tokenizer.get_added_tokens_decoder()
        self.ranked = Encoding("ranked", pat_str=SPLIT, special_tokens={},
                               mergeable_ranks={t: i for i, t in enumerate(self.tokens) if i not in special})
        self.same = self.ranked.encode_ordinary(PROBE) == self._encode([PROBE])[0]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        if not self.same:
            return self._encode([" " + t for t in texts])
        return [self._encode([" " + t])[0] if len(t) >= 1000 and LONG_GAP.search(t) else self.ranked.encode_ordinary(" " + t) for t in texts]


class Pieces:
    """A SentencePiece model, which puts a space before each text."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.tokens = []
        for piece in self.pieces():
            byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
            self.tokens.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())

    def pieces(self) -> list[str]:
        return [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def load(model: str | bytes) -> tuple[ByteLevel | Pieces, np.ndarray]:
    """The tokenizer of this Python worker, kept from task to task, and the number of bytes of each token."""
    tokenizer = ByteLevel(model) if isinstance(model, str) else Pieces(model)
    return tokenizer, np.array([len(t) for t in tokenizer.tokens])


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values of two ascending arrays with the same last value are equal, as places in both."""
    found = [(np.array([len(a) - 1]), np.array([len(b) - 1]))]
    low, high = np.array([0]), np.array([len(a) - 1])  # stretches of ``a`` that are still to be searched
    while len(low := low[keep := low < high]):
        high = high[keep]
        middle = (low + high) // 2
        i, j = middle.copy(), np.searchsorted(b, a[middle])
        while len(apart := np.flatnonzero((i < high) & (a[i] != b[j]))):
            i[apart] = np.searchsorted(a, b[j[apart]])
            j[apart] = np.searchsorted(b, a[i[apart]])
        cut = i < high  # without a cut from the middle on, only the lower half is left to search
        found.append((i[cut], j[cut]))
        low, high = np.concatenate([low, i[cut] + 1]), np.concatenate([middle, high[cut]])
    i, j = (np.sort(np.concatenate(x)) for x in zip(*found))
    return i, j


def align(texts: Sequence[str], models: tuple[str, bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The ids of both tokenizers, and the number of each one's tokens in every group, for all texts one after another.

    Then, how many of these values each text has.  A text of which a tokenizer
    doesn't keep all bytes has none.
    """
    sides = []
    for model in models:
        tokenizer, sizes = load(model)
        ids = tokenizer.encode(texts)
        sides.append((ids, [b"".join(map(tokenizer.tokens.__getitem__, x)) == (" " + t).encode() for x, t in zip(ids, texts)], sizes))
    usable = [x and y for x, y in zip(sides[0][1], sides[1][1])]
    values, counts, ends = [], [], []
    for ids, _, sizes in sides:
        used = ids if all(usable) else [x if ok else [] for x, ok in zip(ids, usable)]
        values.append(np.fromiter(chain.from_iterable(used), np.int32))
        counts.append(np.fromiter(map(len, used), np.int64))
        ends.append(np.cumsum(sizes[values[-1]]))
    if not any(usable):
        return [np.zeros(0, np.int32)] * 4, [np.zeros(len(texts), np.int64)] * 4
    cuts = common_ends(*ends)  # all texts at once: they end together on both sides
    groups = np.diff(np.searchsorted(cuts[0], np.cumsum(counts[0])), prepend=0)
    return [*values, *[np.diff(cut, prepend=-1).astype(np.int32) for cut in cuts]], [*counts, groups, groups]


class Aligner:
    """Aligns texts word by word, each distinct word once.

    Neither tokenizer has a token that goes on after a single space, so every such
    space is a cut.  Texts with other white space next to a space are taken whole.
    """

    def __init__(self, models: tuple[str, bytes]):
        self.models = models
        split = re.compile("[^▁]▁")
        self.by_word = load(models[0])[0].same and not any(map(split.search, load(models[1])[0].pieces()))
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.values = [np.zeros(0, np.int32) for _ in range(4)]
        self.counts = [np.zeros(0, np.int64) for _ in range(4)]

    def __call__(self, texts: Sequence[str]) -> list[pa.ListArray]:
        """The four columns of ``align`` with a list for each text."""
        if len(self.numbers) > WORDS or len(self.values[0]) > 8 * WORDS:
            self.clear()
        split = [(t.split(" ") if self.by_word and not GAP.search(t) else [t]) if t else [] for t in texts]
        if new := list(set().union(*split).difference(self.numbers)):
            self.numbers |= zip(new, range(len(self.numbers), len(self.numbers) + len(new)))
            for kept, found in zip((self.values, self.counts), align(new, self.models)):
                kept[:] = map(np.append, kept, found)
        sizes = np.array([len(x) for x in split])
        words = np.array([self.numbers[w] for x in split for w in x], np.int64)
        text = np.repeat(np.arange(len(texts)), sizes)
        changed = np.bincount(text, self.counts[0][words] == 0, len(texts)) > 0  # a tokenizer doesn't keep all bytes
        words, text = words[~changed[text]], text[~changed[text]]
        out = []
        for values, counts in zip(self.values, self.counts):
            count = counts[words]
            ends = np.cumsum(count)
            places = np.repeat((np.cumsum(counts) - counts)[words] - ends + count, count) + np.arange(count.sum())
            offsets = np.cumsum(np.append(0, np.bincount(text, count, len(texts)))).astype(np.int32)
            out.append(pa.ListArray.from_arrays(offsets, values[places]))
        return out


@lru_cache(maxsize=1)
def aligner(models: tuple[str, bytes]) -> Aligner:
    """The aligner of this Python worker, kept from task to task."""
    return Aligner(models)


def align_tokens(docs: DataFrame, models: tuple[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of two tokenizers for every document, in groups that cover the same bytes.

    Returns ``id_col``; ``a_ids`` and ``b_ids``, the tokens of a space and the
    text; and ``a_sizes`` and ``b_sizes``, how many of them each group takes.  All
    are empty for null and empty texts, and for texts that a tokenizer changes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            arrays = aligner(models)([(t or b"").decode() for t in batch.column("_text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=[id_col, "a_ids", "b_ids", "a_sizes", "b_sizes"])

    return with_bytes(docs, text_col, id_col).mapInArrow(run, f"{id_col} {docs.schema[id_col].dataType.simpleString()}, {ALIGNED}")


def _flat(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy().astype(np.int64)


def _links(batch: pa.RecordBatch) -> np.ndarray:
    """The two tokens before each cut as one number."""
    a, b = (_flat(batch, f"{s}_ids")[np.cumsum(_flat(batch, f"{s}_sizes")) - 1] for s in "ab")
    return a << 32 | b


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Let queries that run meanwhile read fewer rows at a time from Parquet files and pass fewer to Python workers.

    Rows with all tokens of a document are long, and Spark holds a whole batch of them for each task.
    """
    names = "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize"
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        for name in names:
            spark.conf.set(name, before[name])


def count_links(aligned: DataFrame) -> DataFrame:
    """``link`` and ``n``: how often the same two tokens end together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            new, n = np.unique(_links(batch), return_counts=True)
            links, place = np.unique(np.concatenate([links, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(links)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], names=["link", "n"])

    return aligned.mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def write_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, numbers: list[str]) -> str:
    """The groups as ``a1,a2|b1;a3|b2,b3``; ``numbers`` has each id followed by a comma, a bar and a semicolon."""
    if not len(a_ids):
        return ""
    places = [np.arange(len(a_ids)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes),
              np.arange(len(b_ids)) + np.repeat(np.cumsum(a_sizes), b_sizes)]
    codes = np.empty(len(a_ids) + len(b_ids), np.int64)
    for at, ids, sizes, last in zip(places, (a_ids, b_ids), (a_sizes, b_sizes), (1, 2)):
        marks = np.zeros(len(ids), np.int64)
        marks[np.cumsum(sizes) - 1] = last
        codes[at] = ids * 3 + marks
    return "".join(map(numbers.__getitem__, codes.tolist()))[:-1]


def score_links(aligned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """How usual the links of each stored document are in the whole corpus.

    Returns ``id_col``; ``n_a`` and ``n_b``, the tokens; ``n_groups``; ``n_links``;
    ``n_best``, the links that are the most frequent ones of their second token;
    ``count_sum``, the corpus counts of all links added up; and ``groups``, their
    tokens as text (see ``write_groups``).
    """
    counted = count_links(aligned).toArrow().sort_by("link")  # as many rows as the vocabularies have endings, at most
    links, counts = counted["link"].to_numpy(), counted["n"].to_numpy()
    most = np.zeros(int((links & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, links & 0xFFFFFFFF, counts)
    best = counts == most[links & 0xFFFFFFFF]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: list[str] = []
        for batch in batches:
            size = 1 + max([_flat(batch, c).max(initial=0) for c in ("a_ids", "b_ids")])
            numbers += [f"{i}{mark}" for i in range(len(numbers) // 3, size) for mark in ",|;"]
            place = np.searchsorted(links, _links(batch))
            groups = np.diff(batch.column("a_sizes").offsets.to_numpy())
            ends = np.cumsum(groups)

            def per_doc(values: np.ndarray) -> pa.Array:
                total = np.concatenate([[0], np.cumsum(values)])
                return pa.array(total[ends] - total[ends - groups])

            texts = [write_groups(*[x.values.to_numpy().astype(np.int64) for x in row], numbers)
                     for row in zip(*[batch.column(c) for c in ("a_ids", "b_ids", "a_sizes", "b_sizes")])]
            tokens = [pa.array(np.diff(batch.column(c).offsets.to_numpy()).astype(np.int64)) for c in ("a_ids", "b_ids")]
            n = pa.array(groups.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *tokens, n, n, per_doc(best[place].astype(np.int64)), per_doc(counts[place]), pa.array(texts, pa.string())],
                names=[id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    kind = aligned.schema[id_col].dataType.simpleString()
    return aligned.mapInArrow(run, f"{id_col} {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def aligned_documents(docs: DataFrame, models: tuple[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align all documents, and score their links (see ``score_links``), with a SHA-256 of ``groups`` in its place.

    Where there are no tokens, it is an empty text.
    """
    scratch = Scratch(docs.sparkSession, "align_tokens")
    with small_batches(docs.sparkSession):
        found = score_links(scratch.store(align_tokens(docs, models, id_col, text_col)), id_col)
        digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
        return scratch.store(found.select(*[c for c in found.columns if c != "groups"], digest))
