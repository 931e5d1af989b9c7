"""Importance resampling against a plain Python version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from quarry.llm import crc, resampling


def words(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def buckets(text):
    w = words(text)
    runs = [" ".join(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)]
    return [zlib.crc32(r.encode()) % 10000 for r in runs]


def expected(docs, target):
    """Each document without its rank, and the drawn ones in order."""
    s, t = np.zeros(10000), np.zeros(10000)
    for counts, texts in ((s, [d[1] for d in docs]), (t, target)):
        for text in texts:
            np.add.at(counts, buckets(text), 1)
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + 10000) / ((a + 1) * (t.sum() + 10000)))) for a, b in zip(s, t)]
    rows, able = [], []
    for i, text in docs:
        found = buckets(text)
        weight, score = sum(gain[b] for b in found), None
        if i is not None:
            h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if len(words(text)) >= 20:
                able.append((-score, i))
        rows.append((i, len(found), weight, score))
    drawn = sorted(able)[: 5 * len(able) // 100]
    return rows, drawn


def test_checksums_of_joined_strings():
    rng = random.Random(1)
    parts = [rng.randbytes(n) for n in [0, 1, 2, 5, 63, 64, 65, 127, 128, 4095, 4096, 5000, 300_000]]
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum([len(p) for p in parts])
    found = crc.checksums(data, ends - [len(p) for p in parts], ends)
    assert found.tolist() == [zlib.crc32(p) for p in parts]
    pairs = [(i, j) for i in range(len(parts)) for j in range(len(parts))]
    a, b = np.array(pairs).T
    size = np.array([len(p) for p in parts])
    assert crc.join(found[a], found[b], size[b]).tolist() == [zlib.crc32(parts[i] + parts[j]) for i, j in pairs]


@pytest.mark.parametrize("copies", [0, 400])
def test_matches_plain_version(spark, copies):
    rng = random.Random(copies)
    text = lambda n: " ".join(rng.choice(["the", "Über", "of", "A1", "x-y", "ñ", "w%d" % rng.randrange(300)]) for _ in range(n))
    docs = [(i, text(rng.choice([3, 19, 20, 40, 200]))) for i in range(600)]
    docs += [(1000, None), (1001, ""), (1002, " . "), (None, text(30)), (1003, "é" * 3000 + " z"), (1004, text(20000))]
    docs += [(7, docs[4][1] + text(20))] * copies  # one row repeated very often
    target = [text(30) for _ in range(20)] + [None, ""]
    rows, drawn = expected(docs, target)
    table = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, rank int, place int").repartition(5)
    found = [tuple(r) for r in resampling.draw(table, spark.createDataFrame([(t,) for t in target], "text string")).collect()]
    assert sorted((r[:4] for r in found), key=repr) == sorted(rows, key=repr)
    ranks = sorted((r[4], -r[3], r[0]) for r in found if r[4] is not None)
    assert ranks == [(n, *d) for n, d in enumerate(drawn, 1)] and len(ranks) > 10


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resampling.draw(none, some).collect() == []
    assert [r["rank"] for r in resampling.draw(some, none).collect()] == [None]
