"""Tag lists: exact items, counts, rankings and co-occurrence on small built rows."""

from __future__ import annotations

import itertools
from collections import Counter

from quarry.operators import approx, ranking, tags

# Made-up artists and tag lists for the test.
ROWS = [
    ("a1", "The Owls", "Russia", "rock;pop", 900),
    ("a2", "DJ  Owl", "Russia", "pop; rock", 900),
    ("a3", "The Owls", "France", "rock;rock", 100),
    ("a4", "Анна и The Owls", "Russia", "", 500),
    ("a5", "Quiet", None, None, 700),
    ("a6", "Brass", "France", "jazz;", 800),
]
SCHEMA = "mbid string, artist_lastfm string, country_mb string, tags_lastfm string, scrobbles_lastfm long"


def _df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_items_are_exact_and_repeats_count(spark):
    counts = dict(tags.item_counts(_df(spark), "tags_lastfm").collect())
    assert counts == {"rock": 3, "pop": 2, " rock": 1, "jazz": 1}


def test_positions_include_empty_items(spark):
    rows = tags.explode_items(_df(spark), "tags_lastfm", ["mbid"], "tag", pos_col="pos").collect()
    assert ("a6", 1, "jazz") in [tuple(r) for r in rows]
    assert all(r["tag"] != "" for r in rows)
    assert len(rows) == 7


def test_trim_and_fold_are_opt_in(spark):
    counts = dict(tags.item_counts(_df(spark), "tags_lastfm", trim=True, fold_case=True).collect())
    assert counts["rock"] == 4


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "k string, v long")
    assert [r["k"] for r in ranking.top_k(df, 2, ["v"], ["k"]).collect()] == ["a", "b"]


def test_top_k_per_group(spark):
    df = spark.createDataFrame(
        [("x", "a", 3), ("x", "b", 3), ("x", "c", 1), (None, "d", 5), (None, "e", 1)], "g string, k string, v long"
    )
    got = {(r["g"], r["rank"], r["k"]) for r in ranking.top_k_per_group(df, ["g"], 2, ["v"], ["k"]).collect()}
    assert got == {("x", 1, "a"), ("x", 2, "b"), (None, 1, "d"), (None, 2, "e")}


def test_argmax_keeps_ties(spark):
    rows = ranking.argmax_rows(_df(spark), "scrobbles_lastfm").collect()
    assert sorted(r["mbid"] for r in rows) == ["a1", "a2"]


def test_cooccurring_pairs_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    vocab = [f"t{i}" for i in range(40)]
    lists = []
    for _ in range(300):
        k = rnd.randint(0, 12)
        items = [rnd.choice(vocab[: rnd.randint(3, 40)]) for _ in range(k)]
        lists.append((";".join(items),))
    lists.append(("",))
    lists.append((None,))
    df = spark.createDataFrame(lists, "t string").select(tags.split_items("t").alias("items"))
    got = [tuple(r) for r in tags.top_cooccurring_pairs(df, "items", 15, start=4).collect()]
    pairs = Counter()
    for (t,) in lists:
        items = sorted({x for x in (t or "").split(";") if x})
        pairs.update(itertools.combinations(items, 2))
    want = sorted(((a, b, n) for (a, b), n in pairs.items()), key=lambda x: (-x[2], x[0], x[1]))[:15]
    assert got == want


def test_heavy_hitters_within_bound(spark):
    import random

    rnd = random.Random(3)
    words = [f"w{int(rnd.paretovariate(1.2))}" for _ in range(20000)]
    df = spark.createDataFrame([(w,) for w in words], "tag string").repartition(6)
    exact = Counter(words)
    total = len(words)
    got = approx.heavy_hitters(df, "tag", 10, max_error=0.001).collect()
    c10 = sorted(exact.values(), reverse=True)[9]
    assert len(got) == 10
    for r in got:
        assert abs(r["cnt"] - exact[r["tag"]]) <= 0.001 * total
        assert exact[r["tag"]] >= c10 - 0.002 * total


def test_distinct_estimate_close(spark):
    df = spark.range(0, 50000).selectExpr("cast(id % 12345 as string) as tag")
    est = approx.distinct_estimate(df, "tag").first()["estimate"]
    assert abs(est - 12345) <= 0.05 * 12345
    empty = spark.createDataFrame([], "tag string")
    assert approx.distinct_estimate(empty, "tag").first()["estimate"] == 0.0


def test_head_tail(spark):
    df = spark.range(0, 30).withColumnRenamed("id", "k")
    rows = ranking.head_tail(df, "k", 3).collect()
    assert sorted((r["end"], r["k"]) for r in rows) == [
        ("head", 0), ("head", 1), ("head", 2), ("tail", 27), ("tail", 28), ("tail", 29)
    ]


def test_distinct_top_rows_step_over_copies(spark):
    # one row repeated many times ahead of the others
    rows = [(1, "a", 5.0)] * 500 + [(2, "b", 4.0), (3, "c", None), (3, "c", 7.0), (4, "d", 9.0), (2, "b", 4.0)]
    df = spark.createDataFrame(rows, "id long, name string, price double").repartition(4)
    head = [tuple(r) for r in ranking.head_distinct(df, "id", 4).collect()]
    assert head == [(1, "a", 5.0), (2, "b", 4.0), (3, "c", None), (3, "c", 7.0)]
    tail = [tuple(r) for r in ranking.head_distinct(df, "id", 3, descending=True).collect()]
    assert tail == [(4, "d", 9.0), (3, "c", None), (3, "c", 7.0)]
    priced = df.where("price is not null")
    top = [tuple(r) for r in ranking.top_k_distinct(priced, 2, "price", "id").collect()]
    assert top == [(4, "d", 9.0), (3, "c", 7.0)]
