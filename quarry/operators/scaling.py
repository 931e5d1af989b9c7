"""Z-score standardisation fitted on one table and applied to any.

Fitting is one aggregate of means and standard deviations (sample with
``ddof=1``, population with ``ddof=0``); only those 2 x d numbers reach the
driver. A constant column (std 0) or one with too few values maps to 0.0;
NULL stays NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaler:
    columns: tuple[str, ...]
    means: tuple[float | None, ...]
    stds: tuple[float | None, ...]

    def scaled(self, col: str, expr: Column | None = None) -> Column:
        i = self.columns.index(col)
        x = F.col(f"`{col}`") if expr is None else expr
        mu, sd = self.means[i], self.stds[i]
        if mu is None or sd is None or sd == 0.0:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x.cast("double") - F.lit(mu)) / F.lit(sd)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.scaled(c) for c in self.columns})

    def scaled_array(self, features: str) -> Column:
        """Standardise an array<double> column whose elements follow ``columns``."""
        x = F.col(features)
        return F.array(*[self.scaled(c, x[i]) for i, c in enumerate(self.columns)])


def fit_scaler(df: DataFrame, cols: Sequence[str], ddof: int = 1) -> Scaler:
    std = F.stddev_samp if ddof == 1 else F.stddev_pop
    row = df.agg(
        *[F.avg(F.col(f"`{c}`").cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
        *[std(F.col(f"`{c}`").cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    n = len(cols)
    return Scaler(tuple(cols), tuple(row[i] for i in range(n)), tuple(row[n + i] for i in range(n)))


def fit_array_scaler(df: DataFrame, features: str, width: int, ddof: int = 1) -> Scaler:
    """Fit on the elements of an array<double> column (named f0, f1, ...).

    Elements are exploded with their position and aggregated per position,
    so the plan has two aggregates whatever the width.
    """
    std = F.stddev_samp if ddof == 1 else F.stddev_pop
    long = df.select(F.posexplode(features).alias("j", "v"))
    stats = {r["j"]: r for r in long.groupBy("j").agg(F.avg("v").alias("m"), std("v").alias("s")).collect()}
    names = tuple(f"f{i}" for i in range(width))
    means = tuple(stats[i]["m"] if i in stats else None for i in range(width))
    stds = tuple(stats[i]["s"] if i in stats else None for i in range(width))
    return Scaler(names, means, stds)
