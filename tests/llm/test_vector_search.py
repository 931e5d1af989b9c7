"""Exact vector search against all pairs scored in Python."""

from __future__ import annotations

import math
import random

import pytest

from quarry.llm import vector_search

NAN, INF = float("nan"), float("inf")


def expected(queries, vectors, k):
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    whole = lambda v: [math.floor(64 * x) for x in v]
    asked = {}
    for i, v in queries:
        if i is not None and usable(v):
            asked[i] = min(asked.get(i, v), v)
    rows = []
    for q, v in asked.items():
        scores = [(-sum(a * b for a, b in zip(whole(v), whole(w))), i) for i, w in vectors if i not in (None, q) and usable(w)]
        rows += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def found(spark, queries, vectors, k):
    schema = "vec_id long, embedding array<double>, length int, at int"
    tables = [spark.createDataFrame([(*r, 0, 0) for r in rows], schema).repartition(3) for rows in (queries, vectors)]
    return sorted(tuple(r) for r in vector_search.top_scores(*tables, k).collect())


@pytest.mark.parametrize("size, cell", [(1.0, 2**19), (1.0, 300), (3e3, 300), (2e6, 2**19)])
def test_matches_all_pairs(spark, monkeypatch, size, cell):
    monkeypatch.setattr(vector_search, "CELL", cell)
    rng = random.Random(3)
    vectors = [(i, [rng.uniform(-size, size) for _ in range(8)]) for i in range(200)]
    same = vectors[7][1]
    vectors += [(i, same) for i in range(300, 380)]  # ties over the k-th place
    vectors += [(20, vectors[3][1]), (5, vectors[5][1]), (400, None), (401, [1.0, None]), (402, [NAN] * 8), (403, [INF] * 8)]
    vectors += [(404, []), (405, [size] * 3), (None, same)]
    queries = [r for r in vectors if r[0] is None or r[0] % 20 == 0]
    assert found(spark, queries, vectors, 20) == expected(queries, vectors, 20)


def test_few_or_no_candidates(spark):
    vectors = [(0, [1.0, 0.5]), (1, [0.25, 0.5]), (2, [-1.0, 0.0])]
    assert found(spark, vectors[:1], vectors, 20) == expected(vectors[:1], vectors, 20)
    assert found(spark, vectors[:1], vectors[:1], 20) == []
    assert found(spark, [], vectors, 20) == []
    assert found(spark, vectors, [], 20) == []


def test_very_long_vectors_take_no_part(spark):
    assert found(spark, [(0, [1.0])], [(1, [1e300]), (2, [1.0])], 5) == [(0, 1, 2, 4096)]
