"""The operators applied to the tables of a data folder, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import language
from .alignment import aligned_documents, read_models
from .fingerprints import near_duplicates
from .licenses import scan_licenses
from .mixing import mix_sources
from .outliers import quality_rules
from .packing import pack_documents
from .surrogates import replace_personal_data
from .token_files import token_files
from .tokens import read_tokenizer
from .vectors import near_vectors
from .word_classes import score_texts

#: Picks the surrogates of personal data; a deployment passes a key of its own, kept secret.
SURROGATE_KEY = b"stockroom"


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies that it belongs to."""
    found = near_duplicates(_documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's links to vectors of its label with a cosine of 0.98 or more, and its group."""
    return near_vectors(read_table(spark, root, "embeddings"))


def training_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in the token files, and a checksum of the ids read back from them."""
    read = token_files(_documents(spark, root), read_tokenizer(), end_id=2)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labelled ones."""
    docs = _documents(spark, root).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = language.fit(docs.filter("not held_out"))
    return language.identify(docs, model, "doc_id", "held_out")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in sequences of at most 4096 tokens."""
    return pack_documents(_documents(spark, root), read_tokenizer(), end_id=1, keep_ids=False)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes that gives the sources their target weights."""
    mix = mix_sources(_documents(spark, root))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that each document names."""
    return scan_licenses(_documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text statistics, and whether simple rules and its robust distance keep it."""
    return quality_rules(_documents(spark, root))


def surrogate_documents(spark: SparkSession, root: str, key: bytes = SURROGATE_KEY) -> DataFrame:
    """Every document with its personal data replaced by consistent surrogates."""
    return replace_personal_data(_documents(spark, root), key)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a class bigram model learned from six sevenths of them."""
    docs = _documents(spark, root).withColumn("train", F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
    return score_texts(docs, "train").select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are."""
    return aligned_documents(_documents(spark, root), read_models())
