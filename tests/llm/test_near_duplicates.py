"""Near-duplicate texts and vectors against comparisons of all pairs."""

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stockroom.llm.components import connected_components
from stockroom.llm.fingerprints import close_pairs, first_copies, near_duplicates
from stockroom.llm.scratch import Scratch
from stockroom.llm.vectors import near_vectors


def components(n, linked):
    """The smallest member of each node's group, by plain search."""
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return label


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_texts():
    draw = np.random.default_rng(3)
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(draw.choice(words, n)) for n in (60, 80, 5, 2, 1, 400, 900)]
    texts += [t + f" end{i}" for t in texts for i in range(3)] + texts[:3] + [None, "", " \n", "ONE Two", "one two"]
    return texts


def test_near_duplicates_match_all_pairs(spark):
    texts = made_up_texts()
    prints = [simhash(t) for t in texts]
    expected = components(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string, node int")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [got[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == expected
    kept = first_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


def test_one_row_of_each_group_stays(spark):
    """Ids may repeat, with the same text or another one, or be missing."""
    a, b = made_up_texts()[:2]
    rows = [(1, a), (1, a), (2, a), (2, b), (2, b), (3, b), (1, b), (None, a), (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, _first string")
    assert sorted(map(tuple, first_copies(docs).collect()), key=str) == sorted(
        [(1, a, "x"), (1, b, "x"), (None, "alone", "x")], key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == first_copies(docs).count() == 0


def test_close_pairs_are_complete():
    draw = np.random.default_rng(5)
    values = draw.integers(0, 1 << 63, 300, dtype=np.uint64)
    values = np.concatenate([values, values[:100] ^ np.uint64(0b1011), values[:50] ^ np.uint64(1 << 40), values[:50] ^ np.uint64(0b1111)])
    got = {(int(a), int(b)) for x, y in close_pairs(values, values, 3) for a, b in zip(x, y)}
    assert got == {(i, j) for i in range(len(values)) for j in range(len(values)) if (int(values[i]) ^ int(values[j])).bit_count() <= 3}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(100, 140)] + [(500, i) for i in range(501, 540)] + [(7, 7)]
    edges = spark.createDataFrame(links, "u long, v long")
    got = {r.node: r.root for r in connected_components(edges, Scratch(spark, "test")).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 500 for i in range(501, 540)}


@pytest.mark.parametrize("leaf", [16, 1024])
def test_near_vectors_match_all_pairs(spark, leaf):
    """Small leaves make deep trees, and split dense groups into tiles."""
    draw = np.random.default_rng(7)
    base = draw.standard_normal((60, 32))
    rows = np.vstack([base, base[:30] + draw.normal(0, 0.08, (30, 32)), base[0] + draw.normal(0, 0.05, (60, 32)), base[:5], 3 * base[5:9]])
    labels = draw.integers(0, 2, len(rows)).tolist()
    vectors = [[float(x) for x in r] for r in rows]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32]
    data = [(i, v, l) for i, (v, l) in enumerate(zip(vectors + odd, labels + [0] * len(odd)))] + [(900, vectors[0], None)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int"), leaf=leaf).collect()}
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    counts = linked.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= counts).all() and found.sum() >= 0.95 * counts.sum()
    groups = components(len(rows), lambda i, j: linked[i, j])
    assert np.mean([got[i].component_id == groups[i] for i in range(len(rows))]) > 0.97
    for i in [*range(len(rows), len(rows) + len(odd)), 900]:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
