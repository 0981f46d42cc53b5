"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns the documents that it keeps, as
it leaves them; the last returns the packed pieces.  Between stages the
documents are stored, so each one starts from a table, whatever came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.llm import language
from stockroom.llm.fingerprints import first_copies
from stockroom.llm.mixing import mixed_documents
from stockroom.llm.packing import pack_documents
from stockroom.llm.queries import SURROGATE_KEY
from stockroom.llm.scratch import Scratch
from stockroom.llm.surrogates import replace_personal_data
from stockroom.llm.tokens import read_tokenizer
from stockroom.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognised language."""
    return language.keep_identified(docs, language.fit(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return first_copies(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return replace_personal_data(docs, SURROGATE_KEY)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs, read_tokenizer(), end_id=1)


STAGES = [
    ("language_id", identify_languages),
    ("near_copies", drop_near_copies),
    ("personal_data", hide_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``."""
    scratch, docs = Scratch(spark, "corpus_pipeline"), read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, root))
    return docs
