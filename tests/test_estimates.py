"""Jobs that tune the descent, estimate prices, fill in countries and find themes, against plain NumPy and SQL."""

from __future__ import annotations

import glob
import json

import numpy as np
import pytest

from helpers import assert_matches_sql
from quarry.plans import artists, reviews


def test_countries_from_service_and_tags(spark, scratch):
    rows = [
        ("a", " Norway ", None, "folk;folk;ice"), ("b", "norway", None, "ice"), ("c", "Norway", None, "ice;rock"),
        ("d", "Peru", "Chile", "flute;rock"), ("e", "Peru", None, None), ("f", "", " Chile ", "ice"), ("g", None, " ", "ice;new"),
        ("h", None, None, "flute;rock;"), ("i", None, None, "new"), ("j", None, None, None), ("k", None, None, "rock"),
    ]
    spark.createDataFrame(rows, "mbid string, country_mb string, country_lastfm string, tags_lastfm string").write.parquet(
        f"{scratch}/artists.parquet"
    )
    got = {r["mbid"]: tuple(r)[1:] for r in artists.artist_country_fill_job(spark, scratch).collect()}
    assert got["f"] == ("Chile", "lastfm", None) and got["i"] == got["j"] == (None, None, None)
    # four labelled artists, four tags: Norway has 3 artists with 5 tags, Peru 1 with 2
    norway, peru = 3 / 4 * 4 / 9, 1 / 4 * 1 / 6
    assert got["g"] == ("Norway", "tags", pytest.approx(norway / (norway + peru)))
    norway, peru = 3 / 4 * 1 / 9 * 2 / 9, 1 / 4 * 2 / 6 * 2 / 6
    assert got["h"] == ("Peru", "tags", pytest.approx(peru / (norway + peru)))
    assert set(got) == set("fghijk")


def test_countries_match_sql(spark, sf0001):
    assert_matches_sql(artists.artist_country_fill_job(spark, sf0001), sf0001, artists.ARTIST_COUNTRY_FILL_JOB_SQL, rel=1e-7, abs_tol=1e-7)


def test_themes_are_stable_and_near_their_centres(spark, scratch, sf0001):
    got = {r["review_id"]: (r["theme"], r["distance"]) for r in reviews.review_themes_job(spark, sf0001, output_dir=f"{scratch}/out").collect()}
    weights = reviews.review_tfidf_matrix(spark, sf0001).toPandas().set_index("review_id")
    once = spark.read.parquet(f"{sf0001}/reviews.parquet").groupBy("review_id").count().toPandas().set_index("review_id")
    X = weights.to_numpy(float)
    length = np.linalg.norm(X, axis=1)
    ids, X = weights.index[length > 0], X[length > 0] / length[length > 0, None]
    assert set(ids) == set(got) and len(once) >= len(got)
    theme = np.array([got[i][0] for i in ids])
    assert set(theme) == set(range(8))
    centres = np.array([X[theme == t].mean(axis=0) for t in range(8)])
    apart = np.linalg.norm(X[:, None] - centres, axis=2)
    assert [got[i][1] for i in ids] == pytest.approx(apart[np.arange(len(X)), theme])
    assert np.mean(apart.argmin(axis=1) != theme) <= 0.01
    words = spark.read.parquet(f"{scratch}/out/words").where("theme = 0").orderBy("rank").collect()
    names = np.array([c.removeprefix("w_") for c in weights.columns])
    assert [w["weight"] for w in words] == pytest.approx(np.sort(centres[0])[::-1][:10])
    assert words[0]["word"] == names[centres[0].argmax()]
