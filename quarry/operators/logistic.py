"""Binary logistic regression on Spark: loss and gradient, Newton fits, fixed-step descent.

With ``z = w.x + b`` and ``p = sigmoid(z)`` the loss of a row is
``max(z, 0) + log1p(exp(-|z|)) - y z``, finite for any z. Fits minimise the
summed loss plus ``l2 / 2 * |w|^2`` (the intercept is not penalised), so
``l2 = 1 / C`` matches the usual ``C`` parameter.

Fits run damped Newton steps: every pass over the cached matrix blocks
returns, per model, the loss, gradient and Hessian sums (a (d+1)^2 partial
per task), and the driver solves one small linear system per model. Several
models (one per cross-validation fold, each with its own standardisation and
training rows) share each pass. Convergence takes about ten passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import log_loss, sigmoid
from quarry.operators.blocks import as_rdd, block_sum, rdd_sum


@dataclass
class LogisticModel:
    """Coefficients on standardised features ``(x - mean) / std`` plus an intercept."""

    coef: np.ndarray
    intercept: float
    mean: np.ndarray | None = None
    std: np.ndarray | None = None
    loss: float = float("nan")
    iterations: int = 0

    def score(self, features: str | Column) -> Column:
        """The linear score z as a native expression over an array<double> column."""
        x = F.col(features) if isinstance(features, str) else features
        terms = []
        for j, w in enumerate(self.coef):
            xj = x[j]
            if self.mean is not None:
                sd = self.std[j]
                if not np.isfinite(sd) or sd == 0.0:
                    continue
                xj = (xj - F.lit(float(self.mean[j]))) / F.lit(float(sd))
            terms.append(xj * F.lit(float(w)))
        return sum(terms, F.lit(float(self.intercept)))

    def predict(self, features: str | Column) -> Column:
        """1.0 where z > 0 strictly, else 0.0."""
        return F.when(self.score(features) > 0, 1.0).otherwise(0.0)

    def probability(self, features: str | Column) -> Column:
        return sigmoid(self.score(features))


@dataclass
class ModelSpec:
    """One model to fit: rows whose fold equals ``held_out`` are left out."""

    held_out: int | None = None
    mean: np.ndarray | None = None
    std: np.ndarray | None = None
    state: dict = field(default_factory=dict)


def loss_gradient(df: DataFrame, features: str, label: str, coef: Sequence[float], intercept: float) -> DataFrame:
    """One row: mean loss and mean gradient (array, intercept last) at given coefficients."""
    x = F.col(features)
    z = sum((x[j] * F.lit(float(w)) for j, w in enumerate(coef)), F.lit(float(intercept)))
    y = F.col(label)
    rows = df.select(z.alias("_z"), y.alias("_y"), x.alias("_x"))
    e = sigmoid(F.col("_z")) - F.col("_y")
    grads = [F.avg(e * F.col("_x")[j]).alias(f"g{j}") for j in range(len(coef))]
    agg = rows.agg(F.avg(log_loss(F.col("_z"), F.col("_y"))).alias("loss"), *grads, F.avg(e).alias("gb"))
    return agg.select("loss", F.array(*[f"g{j}" for j in range(len(coef))], "gb").alias("gradient"))


def _expit(z: np.ndarray) -> np.ndarray:
    """Sigmoid without overflow for any z."""
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def _standardize(X: np.ndarray, mean, std) -> np.ndarray:
    if mean is None:
        return X
    safe = np.where((std > 0) & np.isfinite(std), std, np.inf)
    return (X - mean) / safe


def confusion(blocks: DataFrame, models: Sequence[LogisticModel], folds: Sequence[int | None]) -> np.ndarray:
    """Per model: true and false positives, false and true negatives on its fold (None: all rows), in one pass."""

    def kernel(X, y, fold, w):
        out = []
        for model, held in zip(models, folds):
            some = slice(None) if held is None else fold == held
            hit = _standardize(X[some], model.mean, model.std) @ model.coef + model.intercept > 0
            true = y[some] == 1
            out += [np.sum(hit & true), np.sum(hit & ~true), np.sum(~hit & true), np.sum(~hit & ~true)]
        return np.array(out, dtype=float)

    return block_sum(blocks, kernel, 4 * len(models)).reshape(-1, 4).astype(int)


def _newton_kernel(specs: list[ModelSpec], thetas: list[np.ndarray], d: int):
    k = d + 1
    width = 2 + k + k * k

    def kernel(X, y, fold, w):
        out = []
        for spec, theta in zip(specs, thetas):
            keep = np.ones(len(y), dtype=bool) if spec.held_out is None else fold != spec.held_out
            Xm = _standardize(X[keep], spec.mean, spec.std)
            Xa = np.hstack([Xm, np.ones((Xm.shape[0], 1))])
            ym, wm = y[keep], w[keep]
            z = Xa @ theta
            p = _expit(z)
            loss = np.sum(wm * (np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z))) - ym * z))
            g = Xa.T @ (wm * (p - ym))
            H = (Xa * (wm * p * (1 - p))[:, None]).T @ Xa
            out.append(np.concatenate([[loss], g, H.ravel(), [wm.sum()]]))
        return np.concatenate(out)

    return kernel, width


def newton_fit(
    blocks: DataFrame,
    d: int,
    specs: list[ModelSpec],
    l2: float = 0.0,
    max_iter: int = 60,
    tol: float = 1e-12,
) -> list[LogisticModel]:
    """Fit one logistic model per spec over the cached blocks, sharing every pass.

    A model stops when half its Newton decrement, which estimates how far
    the loss still is above the minimum, drops below ``tol`` per row. On
    separable data the loss only approaches 0, and the fit stops as soon as
    it is that close. Raises if a model has not converged after ``max_iter`` passes.
    """
    k = d + 1
    pen = np.full(k, l2)
    pen[-1] = 0.0
    thetas = [np.zeros(k) for _ in specs]
    prev = [None] * len(specs)
    steps = [None] * len(specs)
    done = [False] * len(specs)
    iters = 0
    last_loss = [float("nan")] * len(specs)
    while not all(done) and iters < max_iter:
        iters += 1
        kernel, width = _newton_kernel(specs, thetas, d)
        sums = block_sum(blocks, kernel, width * len(specs))
        for m in range(len(specs)):
            if done[m]:
                continue
            part = sums[m * width:(m + 1) * width]
            n = part[-1]
            theta = thetas[m]
            f = part[0] + 0.5 * float(np.sum(pen * theta * theta))
            g = part[1:1 + k] + pen * theta
            H = part[1 + k:1 + k + k * k].reshape(k, k) + np.diag(pen)
            if prev[m] is not None and f > prev[m][0] + 1e-12 * abs(prev[m][0]) and steps[m] is not None:
                steps[m] = steps[m] / 2
                thetas[m] = prev[m][1] - steps[m]
                if np.max(np.abs(steps[m])) < 1e-14:
                    thetas[m] = prev[m][1]
                    done[m] = True
                continue
            last_loss[m] = f / n if n else float("nan")
            step = np.linalg.lstsq(H, g, rcond=None)[0]
            decrement = float(g @ step) / 2.0
            prev[m] = (f, theta)
            steps[m] = step
            if not np.isfinite(decrement) or decrement <= tol * max(n, 1.0):
                done[m] = True
            else:
                thetas[m] = theta - step
    if not all(done):
        raise RuntimeError(f"{done.count(False)} of {len(specs)} models have not converged after {max_iter} passes")
    models = []
    for m, spec in enumerate(specs):
        theta = prev[m][1] if prev[m] is not None else thetas[m]
        models.append(
            LogisticModel(theta[:-1].copy(), float(theta[-1]), spec.mean, spec.std, last_loss[m], iters)
        )
    return models


def fixed_step_descent(
    blocks: DataFrame,
    d: int,
    steps: int,
    learning_rate: float,
    l2: float = 0.0,
    start: Sequence[float] | None = None,
    tol: float | None = None,
    mean: np.ndarray | None = None,
    std: np.ndarray | None = None,
    append_ones: bool = False,
) -> tuple[np.ndarray, list[float], int]:
    """Full-batch descent ``theta -= lr / n * (X^T (p - y) + l2 * theta)``, all of theta penalised.

    Features are standardised with ``mean``/``std`` when given (constant
    columns become 0) and get a trailing column of ones with
    ``append_ones``; ``d`` counts the columns after both. Starts at zero or
    at ``start``; with ``tol`` it stops early once a step changes the mean
    loss by less than ``tol``. Returns the final theta, the mean loss after every
    step taken (penalty excluded) and n. Each step is one pass; the loss
    after step t comes from the pass that takes step t + 1.
    """

    width = d - 1 if append_ones else d
    scale = np.ones(width) if mean is None else np.where((std > 0) & np.isfinite(std), 1 / np.where(std > 0, std, 1), 0.0)

    def make(theta):
        # dividing d numbers by the deviations does for dividing every row
        coef, constant = theta[:width] * scale, theta[width:].sum()

        def kernel(X, y, fold, w):
            if mean is not None:
                X -= mean
            z = X @ coef + constant
            e = np.exp(-np.abs(z))
            loss = np.sum(np.maximum(z, 0) + np.log1p(e) - y * z)
            miss = np.where(z > 0, 1.0, e) / (1.0 + e) - y
            return np.concatenate([[loss, len(y)], (miss @ X) * scale, [miss.sum()] if append_ones else []])

        return kernel

    theta = np.zeros(d) if start is None else np.asarray(start, dtype=float).copy()
    losses: list[float] = []
    n = 0
    rows = as_rdd(blocks)
    try:
        for t in range(steps + 1):
            sums = rdd_sum(rows, make(theta), d + 2)
            n = int(round(sums[1]))
            if n == 0:
                raise ValueError("no rows to descend on")
            if t > 0:
                losses.append(float(sums[0] / n))
                if tol is not None and len(losses) > 1 and abs(losses[-2] - losses[-1]) < tol:
                    break
            if t == steps:
                break
            theta = theta - (learning_rate / n) * (sums[2:] + l2 * theta)
    finally:
        rows.unpersist()
    return theta, losses, n
