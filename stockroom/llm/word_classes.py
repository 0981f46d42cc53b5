"""Scoring texts with a class-based bigram model.

An exchange algorithm sorts words into classes so that the class of a word says
as much as possible about the class of the next one.  A word's probability is
that of its class after the class before it, times its own within its class.

First the most frequent words are clustered one by one, while all others share a
unit with the words that end in the same three bytes.  A pass of the exchange
counts, over all training texts, the classes next to each unit, and moves units to
the class that raises the likelihood most.  Half of the units may move in a pass,
as they decide without knowing of each other's moves.  Then each of the other words
picks a class of its own by the same measure.  These words, their counts and their
classes stay in a table that is joined, never sent around: tasks get the counts of
class pairs and the frequent words.  The number of classes grows with the vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .scratch import Scratch
from .text import CHUNK, lower_words, text_chunks, with_bytes

#: The token that ends each text.
END = b"\n"
#: Words that every task knows, and groups in which all others start.
UNITS, GROUPS = 1 << 14, 1 << 10
#: The least number of classes.
CLASSES = 32
PASSES = 12
#: Bytes of text that look up their rare words together.
BLOCK = 1 << 24
#: Pieces in which the tables of neighbours are added up.
PARTS = 64


def count_words(docs: DataFrame, text_col: str, most: int = 500_000) -> DataFrame:
    """``word`` and ``c`` for all tokens of ``docs``; tasks count up to ``most`` words before they pass them on."""
    def rows(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                          names=["word", "c"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in text_chunks(batches):
            for text in batch.column("_text").to_pylist():
                seen.update(lower_words(text))
            seen[END] += batch.num_rows
            if len(seen) > most:
                yield rows(seen)
                seen = Counter()
        yield rows(seen)

    return with_bytes(docs, text_col).mapInArrow(run, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def classes_for(types: int) -> int:
    """The number of classes for so many different words."""
    return max(CLASSES, round(CLASSES * (types / UNITS) ** 0.125))


@dataclass
class Vocabulary:
    """The end and the most frequent words, with their counts."""

    words: list[bytes]
    counts: np.ndarray
    number: dict[bytes, int] = field(init=False)

    def __post_init__(self):
        self.number = {w: i for i, w in enumerate(self.words)}


def group_of(word: bytes) -> int:
    """The unit in which a word starts that isn't among the most frequent."""
    return UNITS + crc32(word[-3:]) % GROUPS


def hashes(words: list[bytes]) -> np.ndarray:
    """The numbers by which words are told apart once texts are encoded; of ten billion words, a few share one."""
    return np.array([xxh3_64_intdigest(w) for w in words], np.uint64).view(np.int64)


def encode(docs: DataFrame, words: Vocabulary, id_col: str, text_col: str, train_col: str) -> DataFrame:
    """Each text as the units of its tokens, ``_text``, and ``rare``, the hashes of its words that are in a group, in order.

    Neighbouring texts of about ``BLOCK`` bytes together have the same ``block``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, end = words.number, words.number[END]
        first, read = TaskContext.get().partitionId() << 32, 0
        for batch in text_chunks(batches):
            units, rare = [], []
            for text in batch.column("_text").to_pylist():
                tokens = lower_words(text)
                codes = np.array([number.get(w, -1) for w in tokens] + [end], np.int64)
                others = [tokens[i] for i in np.flatnonzero(codes < 0).tolist()]
                codes[codes < 0] = [group_of(w) for w in others]
                units.append(codes.astype(np.uint16).tobytes())
                rare.append(hashes(others))
            block = pa.array(np.full(batch.num_rows, first + read // BLOCK))
            read += batch.column("_text").nbytes
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), block, pa.array(rare, pa.list_(pa.int64())),
                                              pa.array(units, pa.binary())], names=["id", "train", "block", "rare", "_text"])

    kind = docs.schema[id_col].dataType.simpleString()
    return with_bytes(docs, text_col, F.col(id_col), F.coalesce(train_col, F.lit(False)).alias("train")).mapInArrow(
        run, f"id {kind}, train boolean, block long, rare array<long>, _text binary")


def _chain(batch: pa.RecordBatch, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The units of all tokens, and those before them; each text follows an end."""
    units = np.frombuffer(b"".join(batch.column("_text").to_pylist()), np.uint16)
    return np.concatenate([np.array([end], np.uint16), units[:-1]]), units


def count_neighbours(texts: DataFrame, classes: np.ndarray, end: int, n_classes: int) -> np.ndarray:
    """For each unit: the classes after it, the classes before it, and how often it follows itself."""
    size, width = len(classes), 2 * n_classes + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after, before, same = np.zeros(size * n_classes, np.int64), np.zeros(size * n_classes, np.int64), np.zeros(size, np.int64)
        for batch in text_chunks(batches, 4 * CHUNK):  # each piece costs a pass over the tables
            left, right = _chain(batch, end)
            after += np.bincount(left.astype(np.int64) * n_classes + classes[right], minlength=len(after))
            before += np.bincount(right.astype(np.int64) * n_classes + classes[left], minlength=len(before))
            same += np.bincount(right[left == right], minlength=size)
        table = np.hstack([after.reshape(size, -1), before.reshape(size, -1), same[:, None]])
        for part, rows in enumerate(np.array_split(table, PARTS)):
            small = rows.astype(np.min_scalar_type(rows.max()))  # most units are far too rare to need 64 bits
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([small.itemsize], pa.int32()),
                                              pa.array([small.tobytes()], pa.binary())], names=["part", "bytes", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, width, cells in zip(batch.column("part").to_pylist(), batch.column("bytes").to_pylist(), batch.column("cells")):
                sums[part] = sums.get(part, np.int64(0)) + np.frombuffer(cells.as_buffer(), f"u{width}").astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
                                         names=["part", "cells"])

    # Whole pieces of the tables are added at once, as single counts would cost far more time.
    pieces = texts.select("_text").mapInArrow(run, "part int, bytes int, cells binary").repartition("part")
    rows = pieces.mapInArrow(add, "part int, cells binary").toArrow().sort_by("part")
    cells = b"".join(rows["cells"].to_pylist())  # a table of fixed size, whatever the texts
    return np.frombuffer(cells, np.int64).reshape(size, width) if cells else np.zeros((size, width), np.int64)


def class_bigrams(table: np.ndarray, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """How often each class follows each other one."""
    out = np.zeros((n_classes, n_classes), np.int64)
    np.add.at(out, classes, table[:, :n_classes])
    return out


def exchange(table: np.ndarray, classes: np.ndarray, n_classes: int, may_move: np.ndarray) -> np.ndarray:
    """Move units to the class that raises the likelihood of the class bigrams most, each as if the others stayed."""
    def h(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    pairs = class_bigrams(table, classes, n_classes).astype(float)
    moved, every = classes.copy(), np.arange(n_classes)
    units = np.flatnonzero(may_move & table.any(axis=1))
    for at in range(0, len(units), 256):
        own = units[at:at + 256]
        row, old = np.arange(len(own)), classes[own]
        after, before = table[own, :n_classes].astype(float), table[own, n_classes:2 * n_classes].astype(float)
        same = table[own, -1].astype(float)
        after[row, old] -= same
        before[row, old] -= same
        rest = np.repeat(pairs[None], len(own), axis=0)
        rest[row, old] -= after
        rest[row, :, old] -= before
        rest[row, old, old] -= same
        gain = (h(rest + after[:, None, :]) - h(rest)).sum(axis=2) + (h(rest + before[:, :, None]) - h(rest)).sum(axis=1)
        inner = rest[:, every, every]
        gain += h(inner + after + before + same[:, None]) + h(inner) - h(inner + after) - h(inner + before)
        # The words around a unit keep their own counts wherever it goes.
        for total, n in ((rest.sum(axis=2) + before, after.sum(axis=1) + same), (rest.sum(axis=1) + after, before.sum(axis=1) + same)):
            gain -= h(total + n[:, None]) - h(total)
        best = gain.argmax(axis=1)
        moved[own] = np.where(gain[row, best] > gain[row, old] + 1e-6, best, old)
    return moved


def best_classes(words: np.ndarray, after: np.ndarray, before: np.ndarray, times: np.ndarray, old: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The class for each word that raises the likelihood most, when the others stay.

    ``words`` numbers the words, in order; ``after`` and ``before`` are the classes
    next to them, so many ``times``.  ``old`` holds the words' classes, with which
    ``pairs`` was counted.
    """
    def h(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    n, size = len(pairs), len(old)
    gain = np.zeros((size, n))

    def add(rows: np.ndarray, slots: np.ndarray, counts: np.ndarray, table: np.ndarray, sign: int) -> None:
        """What ``counts`` more in a column of ``table`` change in each class; in its old class a word is counted already."""
        for count in np.unique(counts):
            own = np.flatnonzero(counts == count)
            row, slot = rows[own], slots[own]
            more = (h(table + count) - h(table)).T[slot]
            there = table[old[row], slot]
            more[np.arange(len(own)), old[row]] = h(there) - h(np.maximum(there - count, 0))
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            gain[row[starts]] += sign * np.add.reduceat(more, starts)

    for near, table in ((after, pairs), (before, pairs.T)):
        keys, counts = add_up(words * n + near, times)
        add(keys // n, keys % n, counts, table, 1)
        add(np.arange(size), np.zeros(size, np.int64), np.bincount(words, times, size).astype(np.int64), table.sum(axis=1)[:, None], -1)
    best, row = gain.argmax(axis=1), np.arange(size)
    return np.where(gain[row, best] > gain[row, old] + 1e-6, best, old)


def add_up(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's ``times``."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    return ordered[starts], np.add.reduceat(times[order], starts) if len(keys) else times


def class_rare_words(texts: DataFrame, classes: np.ndarray, end: int, pairs: np.ndarray) -> DataFrame:
    """``word`` (its hash), ``c`` and ``class`` of all words in ``texts`` that aren't among the most frequent.

    Tasks count the classes beside each word before they pass them on.  Then the
    rows of a word follow one another, and those that go on in the next batch
    wait as counts, so that a word costs the same memory however often it occurs.
    """
    n = len(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, 4 * CHUNK):
            left, right = _chain(batch, end)
            at = np.flatnonzero(right >= UNITS)  # an end follows each
            near = classes[right[at + 1]] * n + classes[left[at]]
            words, first, number = np.unique(batch.column("rare").flatten().to_numpy(), return_index=True, return_inverse=True)
            keys, times = add_up(number * n * n + near, np.ones(len(at), np.int64))
            own = keys // (n * n)
            group = right[at][first][own].astype(np.int64) - UNITS
            seen = times << 32 | keys % (n * n) * GROUPS + group  # one number takes half the room of three
            yield pa.RecordBatch.from_arrays([pa.array(words[own]), pa.array(seen)], names=["word", "seen"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(word: np.ndarray, place: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
            near, unit = place // GROUPS, UNITS + place % GROUPS
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]][:len(word)])
            number = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(word)))
            best = best_classes(number, near // n, near % n, times, classes[unit[starts]], pairs)
            sums = np.bincount(number, times, len(starts)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(word[starts]), pa.array(sums), pa.array(best, pa.int32())], names=["word", "c", "class"])

        rest = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            word, seen = [c.to_numpy() for c in batch.columns]
            rows = [np.concatenate(x) for x in zip(rest, (word, seen & (1 << 32) - 1, seen >> 32))]
            if not len(rows[0]):
                continue
            last = int(np.flatnonzero(rows[0] != rows[0][-1])[-1]) + 1 if rows[0][0] != rows[0][-1] else 0
            if last:
                yield settle(*[r[:last] for r in rows])
            places, times = add_up(rows[1][last:], rows[2][last:])
            rest = [rows[0][last:last + len(places)], places, times]
        if len(rest[0]):
            yield settle(*rest)

    found = texts.select("rare", "_text").mapInArrow(count, "word long, seen long")
    return found.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word long, c long, class int")


def label_texts(texts: DataFrame, rare: DataFrame, words: Vocabulary, classes: np.ndarray) -> DataFrame:
    """Each text as the classes of its tokens, ``_text``; ``known`` of them are in the training texts.

    ``logs`` is the sum of log10(count + 1).  New words keep the class of their
    group.  Each block of texts asks once for each of its words.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("asks").to_numpy()
            starts = np.flatnonzero(np.diff(blocks, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(blocks)]):
                distinct = np.unique(batch.column("rare").slice(start, end - start).flatten().to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(distinct), blocks[start])), pa.array(distinct)], names=["asks", "word"])

    asked = texts.select(F.col("block").alias("asks"), "rare").mapInArrow(ask, "asks long, word long")
    told = asked.join(rare, "word").select("asks", "word", "c", "class")
    logs = np.log10(words.counts + 1)

    def run(block: pa.Table, told: pa.Table) -> pa.Table:
        told = told.sort_by("word")
        keys, counts, own = [told[c].to_numpy() for c in ("word", "c", "class")]
        known, sums, labels = [], [], []
        for text, hashed in zip(block["_text"], block["rare"]):
            units = np.frombuffer(text.as_buffer(), np.uint16)
            label, found = classes[units].astype(np.uint16), units[units < UNITS]
            seen, more = int((words.counts[found] > 0).sum()), 0.0
            if len(hashed) and len(keys):
                asked = hashed.values.to_numpy()
                at = np.searchsorted(keys, asked)
                at[at == len(keys)] = 0
                hit = np.flatnonzero(keys[at] == asked)
                label[np.flatnonzero(units >= UNITS)[hit]] = own[at[hit]]
                seen, more = seen + len(hit), float(np.log10(counts[at[hit]] + 1).sum())
            known.append(seen)
            sums.append(float(logs[found].sum()) + more)
            labels.append(label.tobytes())
        return pa.table({"id": block["id"], "train": block["train"], "known": pa.array(known, pa.int64()),
                         "logs": pa.array(sums, pa.float64()), "_text": pa.array(labels, pa.binary())})

    return texts.groupBy("block").cogroup(told.groupBy("asks")).applyInArrow(
        run, f"id {texts.schema['id'].dataType.simpleString()}, train boolean, known long, logs double, _text binary")


def count_pairs(labelled: DataFrame, end: int, n_classes: int) -> np.ndarray:
    """How often each class follows each other one in texts of classes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(n_classes * n_classes, np.int64)
        for batch in text_chunks(batches):
            left, right = _chain(batch, end)
            pairs += np.bincount(left.astype(np.int64) * n_classes + right, minlength=len(pairs))
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], names=["pair", "n"])

    rows = labelled.select("_text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(n_classes * n_classes, np.int64)
    pairs[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return pairs.reshape(n_classes, n_classes)


def score_texts(docs: DataFrame, train_col: str, id_col: str = "doc_id", text_col: str = "text", n_classes: int | None = None,
                passes: int = PASSES) -> DataFrame:
    """Log10 probabilities of all texts under a model of those whose ``train_col`` is true.

    Tokens are the words between ASCII white space, with A-Z in lower case, and
    one end; a null text has the end alone.  Returns ``id_col``, ``train``,
    ``n_tokens``, ``n_known`` (tokens that occur in the training texts),
    ``train_tokens``, ``base_score`` (each word by its count, plus one, alone),
    ``score`` (the class model) and ``perplexity``.  Without ``n_classes``, their
    number follows from that of the different words.
    """
    scratch = Scratch(docs.sparkSession, "score_texts")
    vocabulary = scratch.store(count_words(docs.filter(train_col), text_col))
    total, types = vocabulary.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    n_classes = n_classes or classes_for(types)
    top = vocabulary.filter("c > 0").orderBy(F.col("word") != END, F.desc("c"), "word").limit(UNITS).toArrow()
    words = Vocabulary(top["word"].to_pylist() or [END], top["c"].to_numpy().astype(np.int64) if len(top) else np.zeros(1, np.int64))
    texts = scratch.store(encode(docs, words, id_col, text_col, train_col))
    scratch.drop(vocabulary)

    size, end = UNITS + GROUPS, words.number[END]
    classes = np.arange(size) % n_classes
    learned = texts.filter("train")
    draw = np.random.default_rng(1)
    for _ in range(passes):
        classes = exchange(count_neighbours(learned, classes, end, n_classes), classes, n_classes, draw.random(size) < 0.5)
    pairs = class_bigrams(count_neighbours(learned, classes, end, n_classes), classes, n_classes)
    rare = scratch.store(class_rare_words(learned, classes, end, pairs))
    labelled = scratch.store(label_texts(texts, rare, words, classes))
    scratch.drop(texts)

    # The words of a class share its probability by their counts plus one; one more part is for unknown words.
    parts = np.bincount(classes[:len(words.words)], weights=words.counts + 1, minlength=n_classes) + 1
    for r in rare.groupBy("class").agg(F.sum(F.col("c") + 1).alias("n")).collect():
        parts[r["class"]] += r.n
    first = int(classes[end])
    pairs = count_pairs(labelled.filter("train"), first, n_classes)
    shares = (pairs.sum(axis=0) + 1) / (pairs.sum() + n_classes)
    class_logs = np.log10((pairs + shares) / (pairs.sum(axis=1, keepdims=True) + 1)) - np.log10(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            left, right = _chain(batch, first)
            sizes = np.array([len(x) // 2 for x in batch.column("_text").to_pylist()])
            scores = np.add.reduceat(class_logs[left, right], np.cumsum(sizes) - sizes)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sizes), pa.array(scores)],
                                             names=[*batch.schema.names[:-1], "n_tokens", "score"])

    own = ["id", "train", "known", "logs"]
    scored = labelled.select(*own, "_text").mapInArrow(
        run, labelled.select(*own, F.lit(0).cast("long").alias("n_tokens"), F.lit(0.0).alias("score")).schema)
    score = F.col("score") + F.col("logs")
    return scored.select(
        F.col("id").alias(id_col), "train", "n_tokens", F.col("known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(total + types + 1))).alias("base_score"),
        score.alias("score"), F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"))
