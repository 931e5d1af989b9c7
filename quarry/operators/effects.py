"""Least squares with one amount per group beside ordinary features.

The groups' amounts are eliminated first: the sums of products within groups are
those over all rows less those of the group means. So the driver solves a system
of the features alone, whatever the number of groups, and each group's amount
follows from its own sums.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.linear import gram


def fit_group_effects(rows: DataFrame, group: str, d: int) -> tuple[np.ndarray, DataFrame]:
    """Weights of the ``d`` features ``x``, and ``(group, amount)``, with the least squared error for ``y``.

    Where several solutions reach the least error, the smallest weights are taken. Features
    should be of similar size. Without rows, all weights are 0 and no group has an amount.
    """
    sums = rows.groupBy(group).agg(
        F.count("*").alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in range(d)]).alias("sx"), F.sum("y").alias("sy")
    )
    root = F.sqrt("n")
    means = sums.select(F.transform("sx", lambda s: s / root).alias("x"), (F.col("sy") / root).alias("y"))
    G, r, _ = gram(rows.select("x", "y"), d)
    between, r_between, _ = gram(means, d)
    within = (G - between)[:d, :d]
    weights = np.linalg.pinv(within, rcond=1e-10, hermitian=True) @ (r - r_between)[:d]
    explained = sum((F.col("sx")[i] * F.lit(float(w)) for i, w in enumerate(weights)), F.lit(0.0))
    return weights, sums.select(group, ((F.col("sy") - explained) / F.col("n")).alias("amount"))
