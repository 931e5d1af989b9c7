"""Benchmark passages against a brute-force search."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import decontamination
from quarry.llm.bits import split_rows
from quarry.llm.words import LETTERS, NOT_SPACE, hash_words, ngrams

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(docs, items):
    windows = {}
    for item, text in items:
        w = WORD.findall(lower(text))
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(str(item))
    out = []
    for doc_id, text in docs:
        w = WORD.findall(lower(text))
        hit, found = set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        out.append((doc_id, len(w), len(hit), tuple(sorted(found))))
    return sorted(out, key=repr)


def test_word_hashes_follow_the_words():
    texts = [None, "", "Ab cd\tab", " é ab", "x" * 5000 + " CD", "ab"]
    words = hash_words(pa.array(texts), NOT_SPACE)
    plain = [w for t in texts for w in re.findall(r"[^\x20\x09-\x0D]+", lower(t))]
    assert len(set(zip(plain, words.hashes.tolist()))) == len(set(plain)) == len(set(words.hashes.tolist()))
    assert words.counts.tolist() == [0, 0, 3, 2, 2, 1]
    sliced = hash_words(pa.array(texts).slice(2, 2), NOT_SPACE)
    assert sliced.hashes.tolist() == words.hashes[:5].tolist()
    assert ngrams(words, 2).counts.tolist() == [0, 0, 2, 1, 1, 1]


def test_matches_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "a", "Ölung", "x1", *[f"w{i}" for i in range(40)]]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 3, 13, 14, 40]))) for i in range(12)]
    items += [(98, None), (99, items[-1][1]), (97, "..."), (96, "of the of")]
    docs = [(i, text(60)) for i in range(30)]
    for i in range(30, 60):
        item = rng.choice(items)[1] or ""
        docs.append((i, f"{text(rng.choice([0, 5, 200]))}. {item.upper()}! {text(7)}"))
    docs += [(60, None), (61, ""), (None, items[3][1]), (5, items[4][1]), (7, text(3) + "," + (items[5][1] or ""))]
    table = spark.createDataFrame([(*d, "n") for d in docs], "doc_id long, text string, items string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_benchmark_passages(table, benchmark).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got], key=repr) == expected(docs, items)
    kept = decontamination.drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert kept.count() == sum(h == 0 or 20 * h < n for _, n, h, _ in expected(docs, items))


def test_scattered_anchors_are_near_matches(spark):
    phrase = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu"
    docs = [(1, phrase.replace("delta", "delta with")), (2, phrase), (3, "alpha " + "and so on " * 20 + "nu beta")]
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, phrase)], "item_id long, text string")
    )
    assert {r.doc_id: (r["items"], r.near_items) for r in found.collect()} == {1: ([], ["7"]), 2: (["7"], []), 3: ([], [])}


def test_replaced_words_are_near_matches(spark):
    # the replaced words are common elsewhere, so others are the anchors
    phrase = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu"
    docs = [(1, phrase.replace("kappa", "other")), (2, phrase), (2, "kappa mu " * 5), (2, phrase.replace("mu", "other"))]
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, phrase)], "item_id long, text string")
    )
    got = {r.text: (r["items"], r.near_items) for r in found.collect()}
    assert [got[t] for _, t in docs] == [([], ["7"]), (["7"], []), ([], []), ([], ["7"])]


@pytest.mark.parametrize("empty", ["docs", "benchmark"])
def test_empty_tables(spark, empty):
    docs = spark.createDataFrame([] if empty == "docs" else [(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([] if empty == "benchmark" else [(1, "a b")], "item_id long, text string")
    rows = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert [tuple(r) for r in rows] == ([] if empty == "docs" else [(1, "a b", 2, 0, [], [])])


def test_texts_without_matches_are_not_shuffled(spark):
    """Also where the matches are too many for a broadcast."""
    phrase = " ".join(f"p{i}" for i in range(13))
    docs = spark.createDataFrame([(i, phrase if i < 5 else f"text {i}") for i in range(400)], "doc_id long, text string").repartition(4)
    items = spark.createDataFrame([(1, phrase)], "item_id long, text string")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        some, rest = split_rows(docs, F.xxhash64("doc_id"), docs.where("doc_id < 5").select(F.xxhash64("doc_id")))
        assert some.count() == 5 and rest.count() == 395
        found = decontamination.find_benchmark_passages(docs, items)
        assert found.where("n_hit = 13").count() == 5 and found.count() == 400
        assert decontamination.drop_contaminated(docs, items).count() == 395
    finally:
        spark.conf.set(key, before)
