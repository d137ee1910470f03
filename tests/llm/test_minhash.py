import random

import numpy as np
from pyspark.sql import Row

from gridload.llm import minhash
from gridload.llm.components import connected_components
from gridload.llm.minhash import near_duplicates, shingle_sets


def brute_sets(texts):
    sets = []
    for text in texts:
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).replace("\n", " ").split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return sets


def grouped(n, edges):
    parent = list(range(n))
    for a, b in edges:
        old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
        parent = [new if p == old else p for p in parent]
    return parent


def edited_copies():
    """Made-up texts: groups of copies with a few words changed, chains included."""
    pick = random.Random(5)
    texts = [None, "", " \n ", "One two", "one TWO", "one two three", "x" * 50_000, "É one two"]
    for size in (30, 60, 200):
        for _ in range(6):
            words = [f"w{pick.randrange(10_000)}" for _ in range(size)]
            for _ in range(12):
                words = list(words)
                for _ in range(pick.randrange(0, 1 + size // 25)):
                    words[pick.randrange(size)] = f"e{pick.randrange(10_000)}"
                texts.append(" ".join(words))
    return texts


def test_groups_equal_brute_force_with_and_without_blocks(spark, monkeypatch):
    texts = edited_copies()
    sets = brute_sets(texts)
    edges = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 75 * len(a | b)
    ]
    expected = grouped(len(texts), edges)
    rows = [Row(doc_id=i, text=text, bands="clash", component=1, block=2) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, bands string, component int, block int")
    for block in (minhash.BLOCK_SHINGLES, 400):
        monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
        found = {r.doc_id: r for r in near_duplicates(frame).collect()}
        assert [found[i].component_id for i in range(len(texts))] == expected
        assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
        assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (None, "a b c d e f")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_long_text_hashes_like_its_parts():
    words = [f"w{i % 977}" for i in range(60_000)]
    whole, = shingle_sets([" ".join(words).encode()])
    again, other = shingle_sets([" ".join(words).encode(), b"w0 w1 w2 w3 w4"])
    assert np.array_equal(whole, again) and np.isin(other, whole).all()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}
