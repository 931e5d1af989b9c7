"""Mergeable moments, profiles, exact ranks and quantiles on built rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import moments, profile, quantiles
from quarry.operators.quantiles import QUARTILES, exact_quantiles
from quarry.operators.ranks import exact_rank, hash_rank


def _prices(spark, values, chunks=None):
    rows = [(chunks[i] if chunks else 0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "chunk int, price double")


def test_chunk_summaries_merge_to_whole(spark):
    df = _prices(spark, [10.0, 20.0, 30.0, 40.0, 100.0], [0, 0, 1, 1, 1])
    parts = {r["chunk"]: r for r in moments.partial_moments(df, "price", ["chunk"]).collect()}
    assert parts[0]["n"] == 2 and parts[0]["mean"] == 15 and parts[0]["variance"] == 25
    assert parts[1]["mean"] == pytest.approx(56.666667) and parts[1]["variance"] == pytest.approx(955.555556)
    merged = moments.merge_moments(moments.partial_moments(df, "price", ["chunk"])).first()
    assert (merged["n"], merged["mean"]) == (5, 40) and merged["variance"] == pytest.approx(1000)


def test_null_price_and_empty_chunks(spark):
    df = spark.createDataFrame([(0, None), (1, 5.0), (1, 7.0)], "chunk int, price double")
    summary = moments.partial_moments(df, "price", ["chunk"])
    rows = {r["chunk"]: r for r in summary.collect()}
    assert rows[0]["n"] == 0 and rows[0]["mean"] is None
    merged = moments.merge_moments(summary).first()
    assert merged["n"] == 2 and merged["mean"] == 6 and merged["variance"] == 1


def test_empty_table(spark):
    df = spark.createDataFrame([], "chunk int, price double")
    row = moments.moments(df, "price").first()
    assert row["n"] == 0 and row["mean"] is None and row["variance"] is None
    merged = moments.merge_moments(moments.partial_moments(df, "price", ["chunk"])).first()
    assert merged["n"] == 0 and merged["mean"] is None and merged["variance"] is None


def test_shift_by_a_billion_keeps_variance(spark):
    vals = [10.0, 20.0, 30.0, 40.0, 100.0]
    df = _prices(spark, [v + 1e9 for v in vals], [0, 0, 1, 1, 1])
    merged = moments.merge_moments(moments.partial_moments(df, "price", ["chunk"])).first()
    assert merged["mean"] == pytest.approx(1e9 + 40)
    assert merged["variance"] == pytest.approx(1000, rel=1e-6)


def test_merge_ignores_chunking(spark):
    rng = np.random.default_rng(1)
    vals = rng.normal(100, 30, 2000)
    df = spark.createDataFrame([(int(i % 7), float(v)) for i, v in enumerate(vals)], "chunk int, price double")
    a = moments.merge_moments(moments.partial_moments(df, "price", ["chunk"])).first()
    b = moments.merge_moments(moments.partial_moments(df.withColumn("chunk", F.lit(0)), "price", ["chunk"])).first()
    assert a["mean"] == pytest.approx(b["mean"]) and a["variance"] == pytest.approx(b["variance"])
    assert a["variance"] == pytest.approx(np.var(vals))


def test_describe_matches_numpy(spark):
    df = spark.createDataFrame([(10.0, 1), (20.0, None), (30.0, 3), (40.0, 4), (100.0, 5), (float("nan"), 6)], "price double, k int")
    rows = {r["column_name"]: r for r in profile.describe(df, ["price", "k"]).collect()}
    p = rows["price"]
    assert p["count"] == 5 and p["std"] == pytest.approx(35.355339)
    assert (p["q25"], p["q50"], p["q75"]) == (20.0, 30.0, 40.0)
    k = rows["k"]
    assert k["q25"] == pytest.approx(np.quantile([1, 3, 4, 5, 6], 0.25))


def test_describe_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    row = profile.describe(df, ["x"]).first()
    assert row["count"] == 0 and row["mean"] is None and row["q50"] is None and row["std"] is None


def test_null_and_distinct_counts(spark):
    df = spark.createDataFrame([("a", 1.0), ("", float("nan")), (None, 2.0), ("a", None)], "s string, d double")
    nulls = dict(profile.null_counts(df).collect())
    assert nulls == {"s": 1, "d": 2}
    distinct = dict(profile.distinct_counts(df).collect())
    assert distinct == {"s": 2, "d": 2}


def test_grouped_quantiles_with_skew(spark):
    rng = np.random.default_rng(5)
    big = rng.integers(0, 50, 5000).astype(float)
    small = rng.normal(0, 1, 31)
    rows = [("hot", float(v)) for v in big] + [("cold", float(v)) for v in small] + [("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: r for r in exact_quantiles(df, "v", QUARTILES, ["g"]).collect()}
    for g, vals in (("hot", big), ("cold", small)):
        for name, p in QUARTILES.items():
            assert got[g][name] == pytest.approx(np.quantile(vals, p))
    assert "none" not in got


@pytest.mark.parametrize("accuracy", [10_000, 100])
def test_quantiles_of_skewed_tied_and_missing_values(spark, monkeypatch, accuracy):
    monkeypatch.setattr(quantiles, "ACCURACY", accuracy)
    rng = np.random.default_rng(2)
    groups = {
        "skewed": rng.lognormal(0, 3, 30_000),
        "tied": np.where(rng.random(30_000) < 0.4, 7.0, rng.normal(7, 2, 30_000)),
        "one value": np.full(12_000, -3.5),
        "edges": np.concatenate([rng.normal(0, 1, 20_000), [1e300, -1e300, -0.0, 0.0]]),
        None: rng.integers(0, 9, 15_000).astype(float),
        "pair": np.array([1.0, 2.0]),
    }
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    rows += [("tied", None), ("skewed", float("nan"))] * 500 + [("missing", None)] * 3
    order = rng.permutation(len(rows))
    df = spark.createDataFrame([rows[i] for i in order], "g string, v double").repartition(6)
    probs = {"least": 0.0, "q1": 0.01, "q50": 0.5, "q75": 0.75, "q999": 0.999, "most": 1.0}
    found = quantiles.exact_quantiles(df, "v", probs, ["g"], [F.count("v").alias("n")])
    found = {r["g"]: r for r in found.collect()}
    assert found["missing"]["n"] == 0 and found["missing"]["q50"] is None
    for g, values in groups.items():
        assert found[g]["n"] == len(values)
        for name, p in probs.items():
            assert found[g][name] == pytest.approx(np.quantile(values, p), rel=1e-12), (g, name)
    whole = quantiles.exact_quantiles(df.where("g = 'tied'"), "v", {"m": 0.5}).collect()
    assert [r["m"] for r in whole] == [pytest.approx(np.median(groups["tied"]), rel=1e-12)]


def test_exact_rank_is_a_permutation(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 3001).alias("k"), (F.col("id") % 3).alias("g"))
    ranked = exact_rank(df, ["k"], ["g"], rank_col="r").collect()
    for g in range(3):
        keys = sorted((r["k"], r["r"]) for r in ranked if r["g"] == g)
        assert [r for _, r in keys] == list(range(len(keys)))


def test_hash_rank_independent_of_partitioning(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "key")
    a, _ = hash_rank(df, "key", 11)
    b, _ = hash_rank(df.repartition(13), "key", 11)
    ra = {r["key"]: r["rank"] for r in a.collect()}
    rb = {r["key"]: r["rank"] for r in b.collect()}
    assert ra == rb and sorted(ra.values()) == list(range(2000))
    c, _ = hash_rank(df, "key", 12)
    assert {r["key"]: r["rank"] for r in c.collect()} != ra


def test_percentile_estimate_rank_bound(spark):
    from quarry.operators.approx import quantiles_estimate

    vals = np.random.default_rng(2).exponential(100, 20000)
    df = spark.createDataFrame([(float(v),) for v in vals], "price double")
    row = quantiles_estimate(df, "price", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).first()
    srt = np.sort(vals)
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        idx = np.searchsorted(srt, row[name])
        assert row[name] in set(vals)
        assert abs(idx - p * len(vals)) <= 0.01 * len(vals)
    assert not math.isnan(row["q50"])


def test_file_row_ids_unique_and_stable(spark, sf001):
    import os

    from quarry.operators.rowids import file_row_ids

    path = os.path.join(sf001, "listings.parquet")
    a = file_row_ids(spark.read.parquet(path)).select("row_id", "id")
    b = file_row_ids(spark.read.parquet(path).repartition(5)).select("row_id", "id")
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert ra == rb
    assert len({r for r, _ in ra}) == len(ra) == spark.read.parquet(path).count()


def test_array_scaler_matches_numpy(spark):
    from quarry.operators.scaling import fit_array_scaler

    rng = np.random.default_rng(4)
    X = rng.normal(3, 2, size=(50, 3))
    X[:, 2] = 7.0
    df = spark.createDataFrame([([float(v) for v in x],) for x in X], "features array<double>")
    for ddof in (0, 1):
        sc = fit_array_scaler(df, "features", 3, ddof=ddof)
        assert np.allclose(sc.means, X.mean(axis=0)) and np.allclose(sc.stds, X.std(axis=0, ddof=ddof))
        scaled = np.array([r[0] for r in df.select(sc.scaled_array("features")).collect()])
        assert np.allclose(scaled[:, :2], (X[:, :2] - X[:, :2].mean(axis=0)) / X[:, :2].std(axis=0, ddof=ddof))
        assert np.all(scaled[:, 2] == 0.0)


@pytest.mark.parametrize("few_groups", [False, True])
def test_quantiles_never_broadcast_the_values(spark, capsys, few_groups):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 5.0), (None, 3.0)], "g string, v double")
    found = exact_quantiles(df, "v", {"m": 0.5}, ["g"], few_groups=few_groups)
    found.explain()
    assert "BuildLeft" not in capsys.readouterr().out
    assert {r["g"]: r["m"] for r in found.collect()} == {"a": 1.5, "b": 5.0, None: 3.0}
