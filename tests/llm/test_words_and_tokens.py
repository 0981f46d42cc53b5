"""Spelling variants, token alignment and toxicity scores."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from stockroom.llm import alignment
from stockroom.llm.spelling import count_words, near_words, spelling_variants

WORDS = ("colour", "color", "colours", "harbour", "harbor", "theatre", "theater", "banana", "bananna", "ananab", "naïveté", "naivété")


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes one word of the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_words_are_counted_over_all_texts(spark):
    rows = [(1, "Colour colour, COLOUR x.y"), (2, None), (3, ""), (3, "Élan élan colour_harbour"), (3, "Élan élan colour_harbour")]
    docs = spark.createDataFrame(rows, "n int, text string").withColumnRenamed("n", "word")
    found = {r.word: r.n for r in count_words(docs, least_length=4, least_count=2).collect()}
    assert found == {"colour": 5, "harbour": 2, "Élan": 2, "élan": 2}


def test_near_words_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    words = set(WORDS) | {"".join(draw.choice("abé") for _ in range(draw.randint(3, 7))) for _ in range(400)} | {"a" * 300, "a" * 301}
    counts = {w: draw.randint(1, 9) for w in words}
    found = near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    pairs = Counter(tuple(sorted((r.a, r.b))) for r in found)
    assert pairs == Counter((a, b) for a in words for b in words if a < b and near(a, b))
    assert all(r.n_a == counts[r.a] and r.n_b == counts[r.b] for r in found)


def test_signatures_do_not_pass_through_the_driver(spark, scratch):
    spark.createDataFrame([(w, 1) for w in WORDS], "word string, n long").write.parquet(f"{scratch}/words")
    plan = near_words(spark.read.parquet(f"{scratch}/words"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_variants_point_to_the_usual_spelling(spark):
    counts = {"colour": 100, "color": 40, "colr": 20, "clr": 1, "colou": 50, "harbour": 7, "zebra": 3, "zebru": 3}
    found = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")).collect()}
    assert found == {
        "colour": (None, "colour", 100, 2, None), "color": ("colour", "colour", 40, 3, 100), "colou": ("colour", "colour", 50, 2, 100),
        "colr": ("color", "colour", 20, 2, 40), "clr": ("colr", "colour", 1, 1, 20), "harbour": (None, "harbour", 7, 0, None),
        "zebra": (None, "zebra", 3, 1, None), "zebru": (None, "zebru", 3, 1, None)}


def test_no_words_give_no_variants(spark):
    docs = spark.createDataFrame([], "id int, text string")
    assert spelling_variants(count_words(docs)).count() == 0


def test_common_ends_equal_the_intersection():
    draw = np.random.default_rng(2)
    for share in (0.02, 0.3, 0.9):
        a, b = (np.append(np.flatnonzero(draw.random(3000) < share), 3000) for _ in range(2))
        i, j = alignment.common_ends(a, b)
        same, x, y = np.intersect1d(a, b, return_indices=True)
        assert (a[i] == same).all() and (i == x).all() and (j == y).all()


@pytest.fixture(scope="module")
def models():
    return alignment.read_models()


# Odd texts made up for the test: other scripts, token names as plain text, control characters, long runs.
TEXTS = ["One two,three  four", "", None, "日本語 😀 ÉTÉ", "<|endoftext|> <0x41> </s>", "\x00\t\n\r\n ", "a▁b", "=" * 3000, " " * 5000 + "x",
         "One two,three  four", "single spaces only, and\na line", "one \n two", "ends \n"]


def test_groups_cover_the_same_bytes_and_can_not_be_cut(models):
    a, b = (alignment.load(m)[0] for m in models)
    found = [[np.array(x, int) for x in row] for row in zip(*[c.to_pylist() for c in alignment.Aligner(models)([t or "" for t in TEXTS])])]
    assert [i for i, x in enumerate(found) if not len(x[0])] == [1, 2, 6]
    for text, (a_ids, b_ids, a_sizes, b_sizes) in zip(TEXTS, found):
        if not len(a_ids):
            continue
        a_ends, b_ends = (np.cumsum([len(t.tokens[i]) for i in ids]) for t, ids in ((a, a_ids), (b, b_ids)))
        assert b"".join(a.tokens[i] for i in a_ids) == b"".join(b.tokens[i] for i in b_ids) == b" " + text.encode()
        common = np.intersect1d(a_ends, b_ends)
        assert (a_ends[np.cumsum(a_sizes) - 1] == common).all() and (b_ends[np.cumsum(b_sizes) - 1] == common).all()
        assert a_ids.tolist() == a._encode([" " + text])[0]


def test_links_are_counted_over_the_corpus(spark, models):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, n_a int, groups string")
    aligned = alignment.align_tokens(docs, models)
    rows = alignment.score_links(aligned).toPandas()
    assert len(rows) == len(TEXTS)
    digests = {r.doc_id: r.groups_sha256 for r in alignment.aligned_documents(docs, models).collect()}
    assert digests == {r.doc_id: sha256(r.groups.encode()).hexdigest() if r.groups else "" for r in rows.itertuples()}
    groups = [[tuple([*map(int, side.split(","))] for side in g.split("|")) for g in t.split(";")] if t else [] for t in rows["groups"]]
    counts = Counter((a[-1], b[-1]) for doc in groups for a, b in doc)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    for row, doc in zip(rows.itertuples(), groups):
        pairs = [(a[-1], b[-1]) for a, b in doc]
        assert (row.n_groups, row.n_links) == (len(doc), len(doc))
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in doc), sum(len(b) for _, b in doc))
        assert row.count_sum == sum(counts[p] for p in pairs)
        assert row.n_best == sum(counts[p] == most[p[1]] for p in pairs)


def test_long_rows_are_read_and_passed_on_in_small_batches(spark):
    names = "spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = [spark.conf.get(name) for name in names]
    with alignment.small_batches(spark, 7):
        assert [spark.conf.get(name) for name in names] == ["7", "7"]
    assert [spark.conf.get(name) for name in names] == before


def test_an_empty_table_has_no_alignments(spark, models):
    assert alignment.aligned_documents(spark.createDataFrame([], "doc_id long, text string"), models).count() == 0


def toxic_texts(count: int, seed: int) -> list[tuple[int, str, int]]:
    """Made-up texts; one in four has a few insults among its 60 words."""
    draw, rows = random.Random(seed), []
    for i in range(count):
        words = ["".join(draw.choice(("ba", "to", "ri", "lem", "sun", "ko")) for _ in range(draw.randint(1, 4))) for _ in range(60)]
        for at in draw.sample(range(60), 3) if i % 4 == 0 else ():
            words[at] = draw.choice(("idiot", "moron", "worthless"))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows
