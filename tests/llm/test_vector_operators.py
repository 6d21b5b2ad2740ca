"""Vector searches against brute force on small made-up vectors, with ties, nulls and unusable components."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekscope.llm import bit_sliced, nearest


@pytest.fixture(scope="module")
def rows():
    vectors = np.random.default_rng(1).normal(size=(300, 8)).astype(np.float32)
    vectors[100:180] = vectors[7]  # many equal vectors
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [math.nan] * 8), (904, [math.inf] * 8), (905, [None] * 8), (906, [1.0, 2.0])]
    return [(i, v.tolist()) for i, v in enumerate(vectors)] + odd


def _found(result):
    out = {}
    for r in sorted(result.collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_searches_equal_brute_force(spark, rows):
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<float>, score int, vector int")
    usable = {i: np.array(v, float) for i, v in rows if v and len(v) == 8 and None not in v and np.isfinite(v).all()}
    products = _found(bit_sliced.top_inner_products(table, F.col("vec_id") % 20 == 0, k=20))
    near = _found(nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10))
    codes = {i: np.floor(v * 64).astype(int) for i, v in usable.items()}
    for q in range(0, 300, 20):
        scores = sorted((-int(codes[q] @ c), i) for i, c in codes.items() if i != q)[:20]
        assert products[q] == [(i, -s) for s, i in scores]
        distances = sorted((math.sqrt(((usable[q] - v) ** 2).sum()), i) for i, v in usable.items() if i != q and v.any())[:10]
        assert [i for i, _ in near[q]] == [i for _, i in distances]
        assert np.allclose([d for _, d in near[q]], [d for d, _ in distances], atol=1e-12)


def test_empty_tables_give_nothing(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert bit_sliced.top_inner_products(table, F.lit(True)).count() == 0
    assert nearest.nearest_neighbours(table, F.lit(True)).count() == 0


def test_sparse_large_and_repeated_vectors(spark):
    """One-hot, zero and very large vectors, ids that occur twice, and ids with two different vectors."""
    held = {20 * i: [float(i == j) for j in range(3)] for i in range(3)} | {1: [0.0, 0.0, 0.0], 60: [0.0, 0.0, 0.0], 2: [3e5, -3e5, 1.0], 3: [-2.0, 0.5, 3e5], 4: [1e15, 1.0, -1e15], 80: [-1e15, 2.0, 1e15]}
    rows = [*held.items(), *list(held.items())[:4], (2, [1.0, 2.0, 3.0]), (60, [-1.0, 0.0, 0.0])]
    found = bit_sliced.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5)
    codes = {i: [math.floor(64 * x) for x in v] for i, v in held.items()}
    got = {}
    for row in found.orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    for query in (i for i in codes if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(codes[query], v)), i) for i, v in codes.items() if i != query)[:5]
        assert got[query] == [(i, -s if abs(s) < 1 << 63 else None) for s, i in best]
    near = nearest.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=3).orderBy("rank").collect()
    assert [(r.vec_id, round(r.score, 6)) for r in near] == [(20, 1.414214), (40, 1.414214), (60, 2.0)]  # the zero vector of 60 takes no part
