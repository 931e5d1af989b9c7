"""Row-wise column expressions: flags, row sums and dot products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(f"`{col}`") if isinstance(col, str) else col


def binary_label(col: str | Column, positive: str = "True") -> Column:
    """1.0 where the text equals ``positive`` exactly, else 0.0 (NULL included)."""
    return F.when(_c(col) == positive, 1.0).otherwise(0.0)


def row_sum(cols: Sequence[str | Column]) -> Column:
    """Sum of the columns within each row, a NULL counting as 0."""
    return sum((F.coalesce(_c(c), F.lit(0)) for c in cols), F.lit(0))


def dot(features: str | Column, weights: Sequence[float]) -> Column:
    """w . x for an array<double> column and fixed weights; NULL if any element is NULL."""
    x = _c(features)
    terms = [x[i] * F.lit(float(w)) for i, w in enumerate(weights)]
    return sum(terms[1:], terms[0]) if terms else F.lit(0.0)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def log_loss(z: Column, y: Column) -> Column:
    """Logistic loss from the linear score, stable for any z: max(z,0) + log1p(e^-|z|) - y z."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - y * z
