"""Model scores: exact unigram and bigram parts, and held-out gain."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import count_filter
from quarry.llm import language_model as lm


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "")) + [None]


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(3)
    follow = {w: rng.sample(range(200), 3) for w in range(200)}
    docs = [(0, None), (1, ""), (2, "Unseen ÄB äb"), (None, "w1 w2"), (7, "w1 W1"), (7, "w1 W1")]
    for i in range(10, 400):
        w = [rng.randrange(200)]
        while len(w) < 50:
            w.append(rng.choice(follow[w[-1]]))
        docs.append((i, " ".join(f"w{x}" for x in w)))
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n long").repartition(3)
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    return docs, lm.score_texts(table, held).collect()


def test_base_score_is_exact(scored):
    docs, rows = scored
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0
    counts = Counter(w for i, t in docs if not held(i) for w in words(t))
    total = sum(counts.values())
    score = lambda t: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words(t))
    expected = sorted(
        ((repr(i), held(i), len(words(t)), sum(counts[w] > 0 for w in words(t)), total, round(score(t), 6)) for i, t in docs)
    )
    got = sorted((repr(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows)
    assert got == expected


def test_bigrams_predict_held_out_text_better(scored):
    held = [r for r in scored[1] if r.held_out and r.n_tokens > 40]
    assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)
    assert all(r.score < 0 for r in scored[1])


def rounded(n):
    """The count that the filter keeps for a frequent bigram."""
    return round(1.2 ** round(math.log(n) / math.log(1.2))) if n else 0


def test_filter_finds_all_its_counts_and_few_others(spark):
    rng = np.random.default_rng(5)
    keys = np.unique(rng.integers(-(2**63), 2**63 - 1, 150_000))
    counts = (20 * (rng.pareto(1, len(keys)) + 1)).astype(np.int64)
    counts[:3] = [0, 1, 7]
    rows = spark.createDataFrame(pa.table({"key": keys, "count": counts}))
    made = count_filter.build_filter(rows)
    assert len(made.words) > 1
    found = made.find(keys.view(np.uint64))
    right = np.array([rounded(int(n)) for n in counts])
    assert np.mean(found == right) > 0.995
    assert found[:3].tolist() == [0, 1, 7]
    assert np.all(np.abs(right - counts) <= 0.11 * counts)
    others = rng.integers(-(2**63), 2**63 - 1, 200_000).view(np.uint64)
    assert np.mean(made.find(others) >= 0) < 0.005


def test_frequent_bigrams_have_rounded_counts(spark):
    texts = spark.createDataFrame([("a b " * 100 + "c d", False), (None, False), ("a b", True)], "text string, held_out boolean")
    model, exact, _ = lm.train(texts)
    at = model.find(lm._tokens(pa.array(["a b a c d"])).hashes)
    got = model.grams.find(lm._bigrams(at[:-1], at[1:]))
    assert got.tolist() == [rounded(100), rounded(99), -1, 1, 1]
    assert exact.count() == 5


@pytest.mark.parametrize("share", [1e-6, 0.004, 0.03, 0.9])
def test_every_bigram_counts_whatever_its_share(spark, monkeypatch, share):
    rng = random.Random(4)
    monkeypatch.setattr(lm, "SHARE", share)
    monkeypatch.setattr(lm, "SHARD_TOKENS", 500)
    docs = [(i, " ".join(f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(rng.randrange(40)))) for i in range(150)]
    docs += [(150, None), (151, docs[3][1]), (152, "new words w1 new words")]
    held = lambda i: i % 5 == 2
    ones, twos, uses = Counter(), Counter(), Counter()
    for i, t in docs:
        uses.update(zip(words(t), words(t)[1:]))
        if not held(i):
            ones.update(words(t))
            twos.update(zip(words(t), words(t)[1:]))
    uni = lambda w: (ones[w] + 0.1) / (sum(ones.values()) + 0.1 * (len(ones) + 1))

    floor = max(share * sum(len(words(t)) for _, t in docs), 1)
    kept = lambda a, b: min(rounded(twos[a, b]), ones[a]) if uses[a, b] >= floor else twos[a, b]

    def score(w, both=lambda a, b: twos[a, b]):
        after = lambda a, b: 0.2 * uni(b) + 0.8 * both(a, b) / ones[a] if ones[a] else uni(b)
        return math.log10(uni(w[0])) + sum(math.log10(after(a, b)) for a, b in zip(w, w[1:]))

    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.score for r in lm.score_texts(table, F.col("doc_id") % 5 == 2).collect()}
    assert got == pytest.approx({i: score(words(t), kept) for i, t in docs})
    # rounding moves no word's probability by more than a tenth or so
    assert all(abs(got[i] - score(words(t))) <= 0.05 * len(words(t)) for i, t in docs)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score_texts(docs, F.lit(False)).count() == 0
