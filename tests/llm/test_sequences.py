"""Token files, packing and mixing: exact round trips and totals."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockroom.llm.mixing import mix_sources, mixed_documents, split_quotas, targets
from stockroom.llm.packing import match_runs, pack_documents
from stockroom.llm.token_files import token_files, write_tokens
from stockroom.llm.tokens import Encoder, read_tokenizer

TEXTS = ["One two, three!", None, "", "É été x", "don't 12 <|endoftext|> stop", "a b " * 3000, "z" * 500, "One two, three!"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(10 * i, t, f"s{i % 2}" if i else None, 1) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, source string, start int")


def expected_ids(text, end):
    return Tokenizer.from_str(read_tokenizer()).encode(text or "", add_special_tokens=False).ids + [end]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    got = Encoder(read_tokenizer(path))([None if t is None else t.encode() for t in TEXTS])
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [whole.encode(t or "", add_special_tokens=False).ids for t in TEXTS]



def test_a_word_is_encoded_once_for_all_its_spellings():
    encoder = Encoder(read_tokenizer())
    encoder([b"Harbour harbour, (harbour) HARBOUR!? \xc3\x89t\xc3\xa9... harbour's"])
    seen = []
    encode = encoder._encode
    encoder._encode = lambda texts, *model: seen.extend(texts) or encode(texts, *model)
    # Odd words made up for the test: combining marks, a special token, endings that start with an apostrophe.
    texts = ["harbour HARBOUR; Harbour,", "ÉTÉ! été", "H\u0331 h\u0331 J\u030c, E\u0301", "x<|endoftext|> it's IT'S, don't'", "ßÿ ªµº µ, ×÷ a1,b2 a_b_ \x1c\x85\u2003x", "", " \n"]
    found = encoder([t.encode() for t in texts])
    assert not {"harbour", "HARBOUR;", "Harbour,", "été", "ÉTÉ!"}.intersection(seen)
    assert found == [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder([None, b""]) == [b"", b""] and encoder([]) == []

def test_token_files_round_trip(spark, docs, scratch):
    got = token_files(docs, read_tokenizer(), end_id=2, length=64).orderBy("doc_id").collect()
    start = 0
    for text, row in zip(TEXTS, got):
        ids = expected_ids(text, 2)
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    shards = write_tokens(docs, scratch, read_tokenizer(), 2, 64).collect()
    for shard in shards:
        with pa.memory_map(os.path.join(scratch, f"{shard.file}.arrow")) as source:
            table = pa.ipc.open_file(source).read_all()
            assert table.schema.field("input_ids").type == pa.list_(pa.uint16(), 64)
            assert sum(sum(m) for m in table["mask"].to_pylist()) == shard.n_tokens
    assert token_files(docs.limit(0), read_tokenizer(), 2).count() == 0


def test_packing_is_gapless_and_tight(docs):
    rows = pack_documents(docs, read_tokenizer(), end_id=1, size=64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(TEXTS):
        pieces = sorted(by_doc[10 * i], key=lambda r: r.piece)
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == expected_ids(text, 1)
        assert [p.start for p in pieces] == [64 * k for k in range(len(pieces))] and all(p.length == 64 for p in pieces[:-1])
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda r: r.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64
    assert len(by_sequence) <= sum(r.length for r in rows) // 64 + 2


def test_best_fit_places_every_piece_once():
    draw = np.random.default_rng(8)
    counts = Counter(np.minimum(draw.geometric(0.02, 5000), 100).tolist())
    fill, placed = Counter(), Counter()
    runs = match_runs(counts, 100).sort_values(["length", "rank"])
    for length, own in runs.groupby("length"):
        ends = [*own["rank"].tolist()[1:], counts[length]]
        for r, end in zip(own.itertuples(), ends):
            for k in range(end - r.rank):
                fill[r.first + k // r.per] += length
                placed[length] += 1
    assert +placed == +counts and max(fill.values()) <= 100
    assert len(fill) <= 1.02 * sum(k * n for k, n in counts.items()) / 100 + 1


def test_targets_share_what_full_sources_leave():
    got = targets({"a": 10, "b": 1000, None: 990, "c": 0})
    assert got["a"] == 30 and got["c"] == 0 and abs(sum(got.values()) - 2000) < 1e-6
    assert abs(got["b"] / got[None] - 2 / 5) < 1e-9  # weights 2 and, as the fourth, 5


def test_splitting_keeps_quotas():
    quotas = np.array([1000, 7, 0, 123])
    split = split_quotas(quotas, 16, 1)
    assert (split.sum(axis=0) == quotas).all() and np.ptp(split.sum(axis=1)) <= 16


def test_mix_meets_targets_and_reruns_agree(spark):
    draw = np.random.default_rng(9)
    rows = [(i, "w " * int(draw.integers(1, 60)) if i % 50 else None, [None, "a", "b", "b"][i % 4]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS _source", "2 AS _shard", "3 AS size")
    first, second = ({r.doc_id: r for r in mix_sources(docs, shards=4).collect()} for _ in range(2))
    assert first == second and len(first) == 2000
    for source in (None, "a", "b"):
        own = [first[i] for i, _, s in rows if s == source]
        assert abs(sum(r.size * len(r.shards) for r in own) / own[0].target - 1) < 0.01
        assert own[0].source_size == sum(r.size for r in own) and max(len(r.shards) for r in own) <= 3
    mixed = mixed_documents(docs, shards=4)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +Counter({i: len(r.shards) for i, r in first.items()})
    parts = mixed.select("doc_id", F.spark_partition_id().alias("shard")).groupBy("doc_id").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    assert {r.doc_id: r.shards for r in parts.collect()} == {i: sorted(r.shards) for i, r in first.items() if r.shards}
    assert mix_sources(docs.limit(0)).count() == 0
