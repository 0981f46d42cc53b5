"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its subwords: byte sequences of two to
four bytes, hashed into buckets, that lie within a word or touch its edge.  A
linear layer and a softmax give the languages' probabilities.  Both are trained
together by stochastic gradient descent, and a held-out part of the sample sets
the temperature and the score under which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import text_chunks, with_bytes

BUCKETS = 1 << 14
UNKNOWN = "und"
#: ASCII characters that aren't letters separate words.
SPACED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def subwords(text: bytes) -> np.ndarray:
    """How often each bucket occurs among the subwords of ``text``, as shares."""
    flat = np.frombuffer(b" " + text.decode().lower().encode().translate(SPACED) + b"   ", np.uint8)
    codes, letter = flat.astype(np.uint32), flat != 32
    n, found = len(flat) - 3, []
    code, inside = codes[:n], np.ones(n, bool)
    for size in (2, 3, 4):
        code = code | codes[size - 1:size - 1 + n] << np.uint32(8 * (size - 1))
        whole = inside & (letter[:n] | letter[1:n + 1])
        found.append(((code[whole] + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(18))
        inside = inside & letter[size - 1:size - 1 + n]
    counts = np.bincount(np.concatenate(found), minlength=BUCKETS).astype(np.float32)
    return counts / max(1, counts.sum())


@dataclass
class LanguageModel:
    """``table`` has a row of logits for each bucket: embeddings times output layer, divided by the temperature."""

    labels: list[str]
    table: np.ndarray
    bias: np.ndarray
    least: float

    def predict(self, text: bytes | None) -> tuple[str, float, bool]:
        """Language, probability, and whether the text is accepted; ``und``, 0 and no without any letter."""
        if not self.labels or not text or not any(map(str.isalpha, text.decode())):
            return UNKNOWN, 0.0, False
        shares = softmax((subwords(text) @ self.table + self.bias)[None])[0]
        best = int(shares.argmax())
        return self.labels[best], float(shares[best]), bool(shares[best] >= self.least)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train(features: np.ndarray, labels: np.ndarray, used: np.ndarray, n_labels: int, size: int = 16, epochs: int = 40, batch: int = 64,
          rate: float = 20.0, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings times output layer, and its bias, after gradient descent over the ``used`` rows in small batches."""
    draw = np.random.default_rng(seed)
    inner = draw.normal(0, 0.1, (features.shape[1], size)).astype(np.float32)
    outer, bias = draw.normal(0, 0.1, (size, n_labels)).astype(np.float32), np.zeros(n_labels, np.float32)
    truth = np.eye(n_labels, dtype=np.float32)[labels]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = draw.permutation(used)
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            seen = features[rows] @ inner
            error = (softmax(seen @ outer + bias) - truth[rows]) / len(rows)
            change = features[rows].T @ (error @ outer.T)
            outer -= 0.05 * step * (seen.T @ error)
            bias -= 0.01 * step * error.sum(axis=0)
            inner -= step * change
    return inner @ outer, bias


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", sample: int = 2000,
        least_share: float = 0.5) -> LanguageModel:
    """Learn the languages of the labelled rows from a sample of about ``sample`` of them.

    The sample, picked by a hash of the id, takes the same number of rows of
    each language as far as it has them.  Its texts are used whole and reach the
    driver as bucket counts.  Rows without label or text are left out.  A fifth
    of the sample sets the temperature.  Texts are rejected below ``least_share``
    of the lowest score among that part's rightly labelled texts.
    """
    known = docs.filter(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r["count"] for r in known.groupBy(label_col).count().collect()}
    labels = sorted(counts)
    if not labels:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, sample / len(labels) / n)])
    point = F.pmod(F.xxhash64(F.lit("language"), id_col), F.lit(1 << 20)) / (1 << 20)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            rows = [subwords(t) for t in batch.column("_text").to_pylist()]
            used = [np.flatnonzero(r).astype(np.int32) for r in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(used), pa.array([r[u] for r, u in zip(rows, used)])],
                                             names=["place", "label", "buckets", "shares"])

    picked = with_bytes(known.filter(point < shares[F.col(label_col)]), text_col,
                        F.xxhash64(text_col, id_col).alias("place"), F.col(label_col).alias("label"))
    rows = picked.mapInArrow(run, "place long, label string, buckets array<int>, shares array<float>").toArrow()
    rows = rows.sort_by([("label", "ascending"), ("place", "ascending")])  # the order in which they come varies
    features = np.zeros((rows.num_rows, BUCKETS), np.float32)
    for i, (buckets, values) in enumerate(zip(rows["buckets"], rows["shares"])):
        features[i, buckets.values.to_numpy()] = values.values.to_numpy()
    truth = np.searchsorted(labels, rows["label"].to_pylist())
    held = np.arange(len(truth)) % 5 == 4
    table, bias = train(features, truth, np.flatnonzero(~held), len(labels))
    if not held.any():
        return LanguageModel(labels, table, bias, 0.0)
    logits, right = features[held] @ table + bias, truth[held]
    loss = {t: -np.log(softmax(logits / t)[np.arange(len(right)), right] + 1e-9).mean() for t in np.geomspace(0.1, 10, 41)}
    heat = min(loss, key=loss.get)
    scores = softmax(logits / heat)
    sure = scores.max(axis=1)[scores.argmax(axis=1) == right]
    return LanguageModel(labels, table / heat, bias / heat, least_share * float(sure.min(initial=1.0)))


def identify(docs: DataFrame, model: LanguageModel, *keep: str, text_col: str = "text") -> DataFrame:
    """``keep`` columns and ``lang_pred``, ``score`` and ``accepted`` for every row of ``docs``.

    Null texts and texts without any letter are ``und`` with score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            labels, scores, accepted = zip(*map(model.predict, batch.column("_text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(labels, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted)],
                names=[*keep, "lang_pred", "score", "accepted"])

    out: list[Column] = [F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("accepted")]
    return with_bytes(docs, text_col, *keep).mapInArrow(run, docs.select(*keep, *out).schema)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a language that the model accepts."""
    @F.pandas_udf("boolean")
    def accepted(texts: pd.Series) -> pd.Series:
        return pd.Series([model.predict(t)[2] for t in texts], dtype=bool)

    return docs.filter(accepted(F.col(text_col).cast("binary")))
