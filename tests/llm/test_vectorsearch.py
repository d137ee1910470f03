"""Top-k search against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridload.llm import vectorsearch
from gridload.llm.queries import nearest_embeddings

VECTORS = "vec_id long, vector array<long>, score long, id string"


def by_brute_force(rows, is_query, k):
    usable = {}
    for vec_id, vector, *_ in rows:
        if vec_id is not None and vector is not None and None not in vector:
            usable[vec_id] = min(vector, usable.get(vec_id, vector))
    out = []
    for query in filter(is_query, usable):
        scores = [(-sum(a * b for a, b in zip(usable[query], vector)), other) for other, vector in usable.items() if other != query]
        out += [(query, rank, other, -score) for rank, (score, other) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1, 3, 150, 10**6, 2**27])
def test_equals_all_products(spark, monkeypatch, size):
    monkeypatch.setattr(vectorsearch, "QUERY_BLOCK", 20)
    monkeypatch.setattr(vectorsearch, "VECTOR_BLOCK", 90)
    draw = np.random.default_rng(size)
    rows = [(i, draw.integers(-size, size + 1, 12).tolist(), 1, "x") for i in range(400)]
    # Made-up odd rows: many equal vectors, ties, nulls, repeated ids, other lengths.
    rows += [(i, rows[5][1], 1, "x") for i in range(1000, 1100)]
    rows += [(2000, None, 1, "x"), (2002, [1, None], 1, "x"), (None, [5] * 12, 1, "x"), (2004, [], 1, "x"), (2006, [size] * 3, 1, "x")]
    rows += [rows[0], (0, [size] * 12, 1, "x")]
    found = vectorsearch.top_inner_products(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 4 == 0, 5)
    assert sorted(tuple(row) for row in found.collect()) == by_brute_force(rows, lambda i: i % 4 == 0, 5)


def test_few_or_no_rows(spark):
    search = lambda rows: vectorsearch.top_inner_products(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0, 5)
    assert search([]).isEmpty()
    assert search([(0, [1], 1, "x")]).isEmpty()
    assert search([(0, [1], 1, "x"), (1, [-3], 1, "x")]).collect() == [(0, 1, 1, -3)]


def test_embeddings_with_missing_and_infinite_components(spark, tmp_path):
    rows = [(0, [0.5, -0.25]), (1, [1.0, float("nan")]), (2, [float("inf"), 0.0]), (3, [0.999, 0.001]), (4, [None, 1.0]), (5, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert nearest_embeddings(spark, str(tmp_path)).collect() == [(0, 1, 3, 128 * 255 - 64 * 0)]
