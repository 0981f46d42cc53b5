"""Grouping the spelling variants of words.

Two words are near if one edit makes one of the other: a character inserted,
deleted or replaced.  Seen as a set of letters, where a repeated letter counts as
another one, a word then differs from a near one by two elements at most.  PartEnum
turns this into an equi-join that misses nothing: the elements are dealt into
parts, and a signature leaves two parts out, so near words share the signature
that leaves out the parts in which they differ.  One edit also leaves one half of
the shorter word as it is, and this half joins the signature.  The words that
meet are then compared exactly.

Each word points to the near word that is used most, if that is used often enough
more; following these pointers leads to the root of a group of variants.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch
from .text import text_chunks, with_bytes

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
PARTS = 4


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3, most: int = 500_000) -> DataFrame:
    """``word`` and ``n`` of the words that are long and frequent enough, over all texts.

    Words are runs of Latin letters, with A-Z in lower case.  Tasks count up to
    ``most`` different words before they pass them on.  Null texts have none.
    """
    def rows(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in text_chunks(batches):
            for text in batch.column("_text").to_pylist():
                seen.update(LETTERS.findall((text or b"").lower().decode()))  # bytes have no other letters to lower
            if len(seen) > most:
                yield rows(seen)
                seen = Counter()
        yield rows(seen)

    found = with_bytes(docs, text_col).mapInArrow(run, "word string, n long").filter(F.char_length("word") >= least_length)
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(words: list[str], longer: bool) -> np.ndarray:
    """A row of signatures for each word; near words share one at least.

    A word has one set for meeting words of its length and those with a letter
    more, and, as the ``longer`` word, another for meeting those with a letter less.
    """
    sizes = np.array([len(w) for w in words], np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)

    # The nth time that a letter stands in a word is an element of its own.
    order = np.lexsort((codes, word))
    sorted_codes = codes[order]
    first = np.flatnonzero(np.diff(word, prepend=-1).astype(bool) | np.diff(sorted_codes, prepend=np.uint64(0)).astype(bool))
    nth = np.arange(len(codes)) - np.repeat(first, np.diff(first, append=len(codes)))
    elements = _mix(sorted_codes << np.uint64(32) | nth.astype(np.uint64) + np.uint64(1))
    sums = np.zeros((len(words), PARTS), np.uint64)
    np.add.at(sums, (word, (elements >> np.uint64(40)) % np.uint64(PARTS)), elements)

    shorter = sizes - longer
    half = np.repeat(shorter // 2, sizes)
    from_end = np.repeat(sizes, sizes) - 1 - place
    halves = np.zeros((len(words), 2), np.uint64)
    for side, inside, at in ((0, place < half, place), (1, from_end < np.repeat(shorter, sizes) - half, from_end)):
        np.add.at(halves[:, side], word[inside], _mix(codes[inside] << np.uint64(32) | at[inside].astype(np.uint64)))
    halves = _mix(halves + shorter.astype(np.uint64)[:, None] * np.uint64(2) + np.arange(2, dtype=np.uint64))

    whole = sums.sum(axis=1)
    kept = [whole - sums[:, p] - sums[:, q] + np.uint64(i) for i, (p, q) in enumerate(combinations(range(PARTS), 2))]
    return np.hstack([_mix(k)[:, None] ^ halves for k in kept]).view(np.int64)


def near_words(counts: DataFrame) -> DataFrame:
    """``a``, ``n_a``, ``b`` and ``n_b`` for each two words of ``counts`` that are near, once.

    Each word has a dozen signatures, which Spark doesn't foresee: left to itself it
    broadcasts them, through the driver, where ``counts`` is small as a file.
    """
    def signed(longer: bool, word: str, n: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, whole.num_rows, 4096):
                    batch = whole.slice(start, 4096)
                    keys = signatures(batch.column(0).to_pylist(), longer)
                    rows = pa.array(np.repeat(np.arange(len(keys)), keys.shape[1]))
                    yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), batch.column(0).take(rows), batch.column(1).take(rows)],
                                                     names=["key", word, n])

        return counts.select("word", "n").mapInArrow(run, f"key long, {word} string, {n} long")

    left = signed(False, "a", "n_a")
    same = signed(False, "b", "n_b").withColumn("longer", F.lit(False))
    right = same.union(signed(True, "b", "n_b").withColumn("longer", F.lit(True)))
    found = left.hint("merge").join(right, (left["key"] == right["key"]) & (right["longer"] | (left["a"] < right["b"]))
                      & (F.levenshtein("a", "b", 1) == 1))
    return found.select("a", "n_a", "b", "n_b").distinct()


def spelling_variants(counts: DataFrame, times: float = 2) -> DataFrame:
    """The usual spelling of each word of ``counts``, which has distinct ``word`` and their ``n``.

    Returns ``word``; ``form``, its near word with the largest ``n`` (the first in
    code-point order among equals) if that is at least ``times`` the word's own,
    else null; ``root``, where following the forms ends, the word itself without
    one; ``n``; ``n_near``, the number of its near words; and ``form_n``.  An empty
    table gives no rows.
    """
    scratch = Scratch(counts.sparkSession, "spelling_variants")
    counts = scratch.store(counts.select("word", "n").filter(F.col("word").isNotNull()))
    pairs = scratch.store(near_words(counts))
    both = pairs.select(F.col("a").alias("word"), F.struct(-F.col("n_b"), "b").alias("near")).union(
        pairs.select("b", F.struct(-F.col("n_a"), "a")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    usual = -F.col("near.col1") >= times * F.col("n")
    words = scratch.store(counts.hint("merge").join(best, "word", "left").select(
        "word", F.when(usual, F.col("near.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("near.col1")).alias("form_n")))

    # Each step doubles how far the pointers reach; a form is used ``times`` as often, so paths are short.
    steps = scratch.store(words.filter("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.store(steps.hint("merge").join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                        F.col("next").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return words.hint("merge").join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
