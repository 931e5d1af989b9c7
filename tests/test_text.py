"""Text cleaning, tokens and TF-IDF on built rows."""

from __future__ import annotations

import math

import pytest

from quarry.functions.text import normalize_text, space_tokens

# Made-up reviews for the test.
DOCS = [(0, "Good, good hotel!"), (1, "bad - hotel  "), (2, "Wi-Fi good"), (3, "! !"), (4, "!!!")]


def _docs(spark, rows=DOCS):
    df = spark.createDataFrame(rows, "id long, Review string")
    return df.select("id", space_tokens(normalize_text("Review")).alias("tokens"))



def test_tokens_follow_single_space_split(spark):
    cases = ["", "   ", " a", "a  b", "a b  ", "a\nb c", None, "x"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(space_tokens("t")).collect()]
    assert got == [[""], [], ["", "a"], ["a", "", "b"], ["a", "b"], ["a\nb", "c"], [], ["x"]]


def test_normalize(spark):
    df = spark.createDataFrame([("Wi-Fi ’«Café» $5 <x>_y",), (None,)], "t string")
    got = [r[0] for r in df.select(normalize_text("t")).collect()]
    assert got == ["wifi ’«café» 5 xy", None]


def test_whitespace_tokens_opt_in(spark):
    from quarry.functions.text import whitespace_tokens

    df = spark.createDataFrame([("  a\tb \n c  ",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(whitespace_tokens("t")).collect()]
    assert got == [["a", "b", "c"], [], []]


def test_review_matrix_equals_pivot_of_long_form(spark, sf001):
    from quarry.plans import reviews

    rows = reviews.review_tfidf_matrix(spark, sf001)
    ids = [r["review_id"] for r in rows.select("review_id").collect()]
    assert ids == sorted(set(ids))
    m = rows.toPandas().set_index("review_id")
    long = reviews.review_tfidf_long(spark, sf001).toPandas().drop_duplicates()
    wide = long.pivot_table(index="review_id", columns="word", values="tfidf", aggfunc="first").fillna(0.0)
    wide.columns = ["w_" + c for c in wide.columns]
    wide = wide.reindex(columns=m.columns).fillna(0.0).reindex(m.index)
    assert m.shape[1] == 100 and len(m) == long["review_id"].nunique()
    assert float((m - wide).abs().max().max()) < 1e-12
