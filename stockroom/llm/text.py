"""Reading texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text handled at once.
CHUNK = 1 << 20


def with_bytes(df: DataFrame, text: str, *columns: str | Column) -> DataFrame:
    """``columns`` and the UTF-8 bytes of ``text`` as the last column, ``_text``."""
    return df.select(*columns, F.col(text).cast("binary").alias("_text"))


def text_chunks(batches: Iterable[pa.RecordBatch], most: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``most`` bytes of ``_text``, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("_text")), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def lower_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; none for a null text."""
    return text.lower().split() if text else []
