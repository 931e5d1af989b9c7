"""Splits, logistic and linear models against independent NumPy solutions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import blocks as blk
from quarry.operators import logistic, splits
from quarry.operators.logistic import ModelSpec


def test_train_test_split_exact_and_repeatable(spark):
    df = spark.range(0, 1003).withColumnRenamed("id", "key")
    a = splits.train_test_split(df, "key", 5, 0.75)
    b = splits.train_test_split(df.repartition(7), "key", 5, 0.75)
    ra = dict(a.select("key", "split").collect())
    assert sum(v == "train" for v in ra.values()) == 752
    assert ra == dict(b.select("key", "split").collect())


def test_kfold_sizes_and_leftovers(spark):
    df = spark.range(0, 13).withColumnRenamed("id", "key")
    folds = [r["fold"] for r in splits.kfold_assign(df, "key", 5, 1).collect()]
    assert sorted(f for f in folds if f is not None) == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]
    assert folds.count(None) == 3


def test_kfold_needs_k_rows(spark):
    df = spark.range(0, 3).withColumnRenamed("id", "key")
    with pytest.raises(Exception):
        splits.kfold_assign(df, "key", 5, 1).collect()


def test_kfold_of_an_empty_table_raises(spark):
    with pytest.raises(Exception, match="at least 5 rows"):
        splits.kfold_assign(spark.range(0).withColumnRenamed("id", "key"), "key", 5, 1).collect()


def test_stratified_folds_balance_labels(spark):
    df = spark.range(0, 503).select(F.col("id").alias("key"), (F.col("id") % 10 == 0).cast("double").alias("label"))
    out = splits.stratified_kfold(df, "key", "label", 5, 9)
    counts = out.groupBy("label", "fold").count().collect()
    for lab in (0.0, 1.0):
        sizes = [r["count"] for r in counts if r["label"] == lab]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def _logistic_data(spark, n=400, seed=0):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 3))
    p = 1 / (1 + np.exp(-(X @ np.array([1.5, -2.0, 0.5]) + 0.3)))
    y = (rng.random(n) < p).astype(float)
    df = spark.createDataFrame([([float(v) for v in x], float(t)) for x, t in zip(X, y)], "features array<double>, label double")
    return df, X, y


def _numpy_newton(X, y, l2=0.0):
    Xa = np.hstack([X, np.ones((len(y), 1))])
    th = np.zeros(Xa.shape[1])
    pen = np.full(Xa.shape[1], l2)
    pen[-1] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-Xa @ th))
        g = Xa.T @ (p - y) + pen * th
        H = (Xa * (p * (1 - p))[:, None]).T @ Xa + np.diag(pen)
        th -= np.linalg.solve(H, g)
    return th


def test_fixture_loss_gradient_at_zero(spark):
    df = spark.createDataFrame([([-1.0], 0.0), ([0.0], 1.0), ([1.0], 0.0), ([2.0], 1.0)], "features array<double>, label double")
    row = logistic.loss_gradient(df, "features", "label", [0.0], 0.0).first()
    assert row["loss"] == pytest.approx(0.693147, abs=1e-6)
    assert row["gradient"] == pytest.approx([-0.25, 0.0])


@pytest.mark.parametrize("l2", [0.0, 1.0])
def test_newton_matches_numpy(spark, l2):
    df, X, y = _logistic_data(spark)
    blocks = blk.to_blocks(df.repartition(3))
    try:
        model = logistic.newton_fit(blocks, 3, [ModelSpec()], l2=l2)[0]
    finally:
        blk.release(blocks)
    want = _numpy_newton(X, y, l2)
    assert np.allclose([*model.coef, model.intercept], want, atol=1e-6)


def test_fixture_newton_values(spark):
    df = spark.createDataFrame([([-1.0], 0.0), ([0.0], 1.0), ([1.0], 0.0), ([2.0], 1.0)], "features array<double>, label double")
    blocks = blk.to_blocks(df)
    try:
        plain, ridge = (logistic.newton_fit(blocks, 1, [ModelSpec()], l2=l2)[0] for l2 in (0.0, 1.0))
    finally:
        blk.release(blocks)
    assert (plain.coef[0], plain.intercept) == pytest.approx((0.908184, -0.454092), abs=1e-5)
    assert (ridge.coef[0], ridge.intercept) == pytest.approx((0.452875, -0.226438), abs=1e-5)


def test_fixed_step_descent_fixture(spark):
    df = spark.createDataFrame(
        [([-1.0, 1.0], 0.0), ([0.0, 1.0], 1.0), ([1.0, 1.0], 0.0), ([2.0, 1.0], 1.0)], "features array<double>, label double"
    )
    blocks = blk.to_blocks(df)
    try:
        theta, losses, n = logistic.fixed_step_descent(blocks, 2, 3, 1.2, 0.5)
    finally:
        blk.release(blocks)
    assert n == 4
    assert losses == pytest.approx([0.634836, 0.618276, 0.611031], abs=1e-6)
    assert theta == pytest.approx([0.482751, -0.084729], abs=1e-6)


def test_fold_models_share_passes(spark):
    df, X, y = _logistic_data(spark, n=300, seed=4)
    folds = np.arange(300) % 3
    rows = [([float(v) for v in x], float(t), int(f)) for x, t, f in zip(X, y, folds)]
    fdf = spark.createDataFrame(rows, "features array<double>, label double, fold int")
    blocks = blk.to_blocks(fdf, fold="fold")
    try:
        models = logistic.newton_fit(blocks, 3, [ModelSpec(m) for m in range(3)])
    finally:
        blk.release(blocks)
    for m in range(3):
        keep = folds != m
        assert np.allclose([*models[m].coef, models[m].intercept], _numpy_newton(X[keep], y[keep]), atol=1e-6)


def test_penalised_descent_matches_numpy(spark, sf0001):
    from quarry.plans import creatures

    theta, losses, n, _, _ = creatures.penalised_descent(spark, sf0001, steps=25)
    raw = creatures.feature_rows(spark, sf0001, type_counts=True).toPandas()
    X = np.vstack(raw["features"].to_numpy())
    y = raw["label"].to_numpy()
    sd = X.std(axis=0)
    Z = np.where(sd > 0, (X - X.mean(axis=0)) / np.where(sd > 0, sd, 1.0), 0.0)
    Z = np.hstack([Z, np.ones((len(y), 1))])
    th = np.zeros(Z.shape[1])
    want = []
    for _ in range(25):
        p = 1 / (1 + np.exp(-Z @ th))
        th = th - (1.2 / len(y)) * (Z.T @ (p - y) + 0.5 * th)
        z = Z @ th
        want.append(np.mean(np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z))) - y * z))
    assert n == len(y)
    assert np.allclose(losses, want, rtol=1e-9)
    assert np.allclose(theta, th, atol=1e-9)


def _fixture_points(spark, n, weights, seed):
    cols = [F.rand(seed + i).alias(f"x{i + 1}") for i in range(3)]
    df = spark.range(0, n, 1, 4).select(*cols)
    target = sum(F.col(f"x{i + 1}") * w for i, w in enumerate(weights))
    return df.withColumn("y", target)


def test_fold_scalers_ignore_the_held_out_fold(spark):
    rng = np.random.default_rng(8)
    X = np.column_stack([rng.normal(1e6, 2, size=60), np.full(60, 0.1)])
    folds = [i % 3 if i < 57 else None for i in range(60)]
    rows = [([float(a), float(b)], 0.0, f) for (a, b), f in zip(X, folds)]
    df = spark.createDataFrame(rows, "features array<double>, label double, fold int").repartition(3)
    packed = blk.to_blocks(df, fold="fold")
    scalers = blk.fold_moments(packed, 2, 3)
    blk.release(packed)
    for m in range(4):
        keep = np.array([f != m for f in folds])
        mean, std = scalers[m]
        assert np.allclose(mean, X[keep].mean(axis=0)) and np.allclose(std[0], X[keep, 0].std(ddof=1))
        assert std[1] == 0.0


def test_cv_accuracy_agrees_with_numpy(spark, sf001):
    from quarry.operators import splits as sp
    from quarry.plans import creatures

    got = {r["fold"]: r for r in creatures.legendary_cv_accuracy(spark, sf001).collect()}
    feats = creatures.feature_rows(spark, sf001)
    folded = sp.kfold_assign(feats, "creature_id", creatures.FOLDS, creatures.SEED).toPandas()
    X = np.vstack(folded["features"].to_numpy())
    y = folded["label"].to_numpy()
    fold = folded["fold"].to_numpy()
    n_fold = len(y) // 5
    accs = []
    for m in range(5):
        train = fold != m
        test = fold == m
        mu, sd = X[train].mean(axis=0), X[train].std(axis=0, ddof=1)
        Z = np.where(sd > 0, (X - mu) / np.where(sd > 0, sd, 1.0), 0.0)
        Za = np.hstack([Z, np.ones((len(y), 1))])
        th = np.zeros(Za.shape[1])
        for _ in range(40):
            p = 0.5 * (1 + np.tanh(0.5 * (Za[train] @ th)))
            g = Za[train].T @ (p - y[train])
            H = (Za[train] * (p * (1 - p))[:, None]).T @ Za[train]
            th -= np.linalg.lstsq(H, g, rcond=None)[0]
        accs.append(np.mean((Za[test] @ th > 0) == (y[test] == 1)))
        assert got[m]["n"] == n_fold
    assert abs(np.mean([got[m]["accuracy"] for m in range(5)]) - np.mean(accs)) <= 0.02


def _np_logistic(Z, y, l2=0.0, iters=60):
    Za = np.hstack([Z, np.ones((len(y), 1))])
    th = np.zeros(Za.shape[1])
    pen = np.full(Za.shape[1], l2)
    pen[-1] = 0.0
    for _ in range(iters):
        p = 0.5 * (1 + np.tanh(0.5 * (Za @ th)))
        g = Za.T @ (p - y) + pen * th
        H = (Za * (p * (1 - p))[:, None]).T @ Za + np.diag(pen)
        th -= np.linalg.lstsq(H, g, rcond=None)[0]
    return th


def _mean_loss(Z, y, th):
    z = np.hstack([Z, np.ones((len(y), 1))]) @ th
    return float(np.mean(np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z))) - y * z))


def _standardize(X, ddof):
    sd = X.std(axis=0, ddof=ddof)
    return np.where(sd > 0, (X - X.mean(axis=0)) / np.where(sd > 0, sd, 1.0), 0.0)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_logistic_fit_reaches_minimum(spark, data_root, folder):
    import os

    from quarry.plans import creatures

    data = os.path.join(data_root, folder)
    coef = dict(map(tuple, creatures.legendary_logistic_fit(spark, data).collect()))
    raw = creatures.feature_rows(spark, data).toPandas()
    X = np.vstack(raw["features"].to_numpy())
    y = raw["label"].to_numpy()
    Z = _standardize(X, 1)
    th = np.array([coef[f"f{i}"] for i in range(X.shape[1])] + [coef["intercept"]])
    best = _mean_loss(Z, y, _np_logistic(Z, y))
    assert _mean_loss(Z, y, th) <= best + 1e-6


def test_cv_f1_agrees_with_numpy(spark, sf001):
    from quarry.operators import splits as sp
    from quarry.operators.scaling import fit_array_scaler
    from quarry.plans import creatures

    got = creatures.legendary_cv_f1(spark, sf001).collect()
    raw = creatures.feature_rows(spark, sf001, type_counts=True)
    folded = sp.stratified_kfold(raw, "creature_id", "label", 5, creatures.SEED).toPandas()
    X = np.vstack(folded["features"].to_numpy())
    y = folded["label"].to_numpy()
    Z = _standardize(X, 0)
    f1s = []
    for m in range(5):
        train, test = folded["fold"].to_numpy() != m, folded["fold"].to_numpy() == m
        th = _np_logistic(Z[train], y[train], l2=1.0)
        pred = (np.hstack([Z[test], np.ones((test.sum(), 1))]) @ th > 0).astype(float)
        tp = np.sum((pred == 1) & (y[test] == 1))
        denom = 2 * tp + np.sum((pred == 1) & (y[test] == 0)) + np.sum((pred == 0) & (y[test] == 1))
        f1s.append(2 * tp / denom if denom else 0.0)
    assert abs(np.mean([r["f1"] for r in got]) - np.mean(f1s)) <= 0.03
    assert sorted(r["fold"] for r in got) == [0, 1, 2, 3, 4]


def test_holdout_accuracy_agrees_with_numpy(spark, sf001, scratch):
    from quarry.operators import splits as sp
    from quarry.plans import creatures

    rows = creatures.legendary_holdout_job(spark, sf001, f"{scratch}/job").toPandas()
    split = sp.train_test_split(creatures.feature_rows(spark, sf001), "creature_id", creatures.SEED, 0.75).toPandas()
    train = split[split["split"] == "train"]
    test = split[split["split"] == "test"]
    assert len(rows) == len(test) and set(rows["creature_id"]) == set(test["creature_id"])
    Xtr, ytr = np.vstack(train["features"].to_numpy()), train["label"].to_numpy()
    Xte, yte = np.vstack(test["features"].to_numpy()), test["label"].to_numpy()
    mu, sd = Xtr.mean(axis=0), Xtr.std(axis=0, ddof=1)
    scale = lambda X: np.where(sd > 0, (X - mu) / np.where(sd > 0, sd, 1.0), 0.0)
    th = _np_logistic(scale(Xtr), ytr)
    want = np.mean((np.hstack([scale(Xte), np.ones((len(yte), 1))]) @ th > 0) == (yte == 1))
    got = np.mean(rows["prediction"].to_numpy() == rows["label"].to_numpy())
    assert abs(got - want) <= 0.02
    metrics = spark.read.json(f"{scratch}/job/metrics").first()
    assert abs(metrics["test_accuracy"] - got) < 1e-12 and len(metrics["cv_fold_accuracy"]) == 5


def test_unconverged_fit_raises(spark):
    rows = [([float(i % 7)], float(i % 3 == 0)) for i in range(60)]
    blocks = blk.to_blocks(spark.createDataFrame(rows, "features array<double>, label double"))
    with pytest.raises(RuntimeError, match="not converged"):
        logistic.newton_fit(blocks, 1, [ModelSpec()], max_iter=1)


def test_blocks_store_narrow_numbers_exactly(spark):
    rows = [([1.0, 300.0], 1.0), ([2.0, -7.0], 0.0)], [([0.1, 1e300], 1.0)], [([0.5, float("nan")], 0.0)], [([1e6, 0.25], 0.0)]
    for some, bytes_each in zip(rows, (2, 8, 8, 4)):
        blocks = blk.to_blocks(spark.createDataFrame(some, "features array<double>, label double").coalesce(1))
        stored = blocks.collect()
        assert sum(len(r["x"]) for r in stored) == bytes_each * 2 * len(some)
        got = [x for r in stored for x in blk.unpack(r)[0].tolist()]
        np.testing.assert_array_equal(got, [x for x, _ in some])
        blk.release(blocks)
