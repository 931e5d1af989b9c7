"""Ranked search by words against scoring every document in Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from quarry.llm import lexical_search


def words(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter("".join(c.lower() if c.isascii() else c for c in w) for w in found)


def expected(docs, queries, k=20):
    held = [(i, words(t)) for i, t in docs if words(t)]
    n, total = len(held), sum(sum(w.values()) for _, w in held)
    df = Counter(t for _, w in held for t in w)
    rows = []
    for q, text in queries:
        scores = []
        for i, w in held:
            m = 75 + 25 * sum(w.values()) * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(c * weight(t) * (10**9 * w[t] // (1000 * w[t] + 12 * m)) for t, c in words(text).items() if t in w)
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("segment, sample, queries_at_once", [(2**24, 10_000, 500), (20_000, 50, 4)])
def test_matches_full_scoring(spark, monkeypatch, segment, sample, queries_at_once):
    for name, value in (("SEGMENT", segment), ("SAMPLE", sample), ("QUERIES", queries_at_once)):
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(8)
    vocabulary = ["É" + str(i) if i % 7 == 0 else f"Word{i}" for i in range(600)]
    text = lambda n: " ".join(vocabulary[int(600 * rng.random() ** 3)] for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 30, 100, 400]))) for i in range(500)]
    docs += [(i, docs[11][1]) for i in range(900, 950)]  # ties over the k-th place
    docs += [(1000, None), (1001, ""), (1002, "., -"), (None, docs[11][1]), (5, docs[5][1]), (1003, text(30_000))]
    queries = [(q, text(rng.choice([1, 10, 40]))) for q in range(12)]
    queries += [(20, docs[11][1] + " " + docs[11][1].upper()), (21, None), (22, "unheard"), (23, "")]
    table = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, n int, rank int").repartition(3)
    found = lexical_search.search(table, spark.createDataFrame(queries, "item_id int, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == expected(docs, queries)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert lexical_search.search(docs.limit(0), queries).collect() == []
    assert lexical_search.search(docs, queries.limit(0)).collect() == []
    assert [r.item_id for r in lexical_search.search(docs, queries).collect()] == ["x"]
