"""Jobs that refresh the catalogue, infer feed types, follow prices and learn from reviews."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import moments
from quarry.plans import reviews
# Made-up feed line for the test.
LINE = '7,"Loft, ""sunny""",9,Ann,Old,Bay,1.5,2.5,Private room,100,2,3,2024-01-31,0.5,10'


def _feed_dir(spark, scratch, lines):
    schema = "feed_file string, line_no long, line string"
    spark.createDataFrame([(f, i, x) for i, (f, x) in enumerate(lines)], schema).write.parquet(f"{scratch}/listing_feed.parquet")
    return scratch


def test_running_moments_match_numpy(spark):
    chunks = {"a": [], "b": [1.0, 5.0], "c": [1000.0], "d": [], "e": [2.0, 2.0, 8.0]}
    rows = [(k, len(v), float(np.mean(v)) if v else None, float(np.var(v)) if v else None) for k, v in chunks.items()]
    df = spark.createDataFrame(rows, "name string, n long, mean double, variance double").repartition(3)
    got = sorted(map(tuple, moments.running_moments(df, "name").collect()))
    seen = []
    for step, (name, values) in enumerate(chunks.items(), 1):
        seen += values
        want = (np.mean(seen), np.var(seen)) if seen else (None, None)
        assert got[step - 1][:3] == (step, name, len(seen))
        assert got[step - 1][3:] == (pytest.approx(want) if seen else want)


def test_sentiment_scores_a_held_out_quarter(spark, sf001):
    rated = spark.read.parquet(f"{sf001}/reviews.parquet").where("Rating is not null").select("review_id").distinct().count()
    rows = reviews.review_sentiment_job(spark, sf001).collect()
    assert len(rows) == len({r["review_id"] for r in rows}) == rated - int(0.75 * rated)
    share = np.mean([r["label"] for r in rows])
    assert np.mean([r["prediction"] == r["label"] for r in rows]) > max(share, 1 - share)
