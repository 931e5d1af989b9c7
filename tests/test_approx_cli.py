"""Approximate queries stay within their stated bounds on the real tables; the CLI runs jobs."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq

from quarry import cli
from quarry.plans import artists, listings, reviews


def _artist_tags(sf_dir):
    rows = pq.read_table(os.path.join(sf_dir, "artists.parquet"), columns=["tags_lastfm"]).to_pylist()
    return [t for r in rows if r["tags_lastfm"] for t in r["tags_lastfm"].split(";") if t]


def test_approx_distinct_tags_within_five_percent(spark, sf001):
    exact = len(set(_artist_tags(sf001)))
    est = artists.approx_distinct_tags(spark, sf001).first()["estimate"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_top_tags_within_bounds(spark, sf001):
    from collections import Counter

    tags = _artist_tags(sf001)
    exact = Counter(tags)
    total = len(tags)
    c10 = sorted(exact.values(), reverse=True)[9]
    got = artists.approx_top_tags(spark, sf001).collect()
    assert len(got) == 10 and len({r["tag"] for r in got}) == 10
    for r in got:
        assert abs(r["cnt"] - exact[r["tag"]]) <= 0.001 * total
        assert exact[r["tag"]] >= c10 - 0.002 * total


def test_approx_price_quartiles_rank_bound(spark, sf001):
    prices = np.array(
        [p for p in pq.read_table(os.path.join(sf001, "listings.parquet"), columns=["price"]).column("price").to_pylist() if p is not None]
    )
    row = listings.approx_price_quartiles(spark, sf001).first()
    srt = np.sort(prices)
    values = [row["q25"], row["q50"], row["q75"]]
    assert values == sorted(values)
    for v, p in zip(values, (0.25, 0.5, 0.75)):
        assert v in set(prices)
        lo, hi = np.searchsorted(srt, v, "left"), np.searchsorted(srt, v, "right")
        target = p * len(prices)
        assert lo - 0.01 * len(prices) <= target <= hi + 0.01 * len(prices)


def test_approx_review_vocabulary(spark, sf001):
    words = {w for r in reviews.review_document_frequency(spark, sf001).collect() for w in [r["word"]] if w != ""}
    est = reviews.approx_distinct_review_words(spark, sf001).first()["estimate"]
    assert abs(est - len(words)) <= 0.05 * len(words)


def test_cli_lists_and_runs_jobs(spark, sf0001, scratch, capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "top_artists_of_top_tags" in listed and "review_tfidf_long" in listed
    assert cli.main(["top_tag", sf0001, "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").collect() == artists.top_tag(spark, sf0001).collect()


def test_heavy_hitters_on_equally_frequent_values(spark):
    from quarry.operators import approx

    df = spark.range(10000).selectExpr("cast(id as string) AS tag")
    assert approx.heavy_hitters(df, "tag", 10).count() == 10
