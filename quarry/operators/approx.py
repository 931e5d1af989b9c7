"""Approximate aggregates with stated error bounds.

- ``distinct_estimate``: HyperLogLog++ (``approx_count_distinct``).
- ``quantiles_estimate``: Greenwald-Khanna style ``percentile_approx``; every
  result is an input value whose rank is within ``n / accuracy`` of the target.
- ``heavy_hitters``: mergeable Misra-Gries summaries, one per partition, summed
  by item; every estimate undercounts by at most ``max_error`` times the total.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import ranking


def distinct_estimate(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """One row, ``estimate``: the approximate number of distinct non-NULL values."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias("estimate"))


def quantiles_estimate(
    df: DataFrame, col: str, probs: dict[str, float], accuracy: int = 10000
) -> DataFrame:
    """One row with one approximate quantile column per entry of ``probs``."""
    ps = list(probs.values())
    q = F.percentile_approx(F.col(col), ps, accuracy)
    return df.agg(q.alias("_q")).select(
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(probs)]
    )


def _misra_gries(capacity: int, col: str):
    def summarize(batches):
        counts = None
        for pdf in batches:
            vc = pdf[col].value_counts(dropna=True)
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > 4 * capacity:
                counts = _reduce(counts, capacity)
        if counts is None or counts.empty:
            return
        counts = _reduce(counts, capacity)
        yield pd.DataFrame({col: counts.index.astype(object), "_est": counts.values.astype("int64")})

    return summarize


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    """Keep at most ``capacity`` counters, lowering all by the next count.

    Counters that reach zero stay: their items may still rank if all are rare.
    """
    if len(counts) <= capacity:
        return counts
    ordered = counts.sort_values(ascending=False, kind="mergesort")
    cut = ordered.iloc[capacity]
    return ordered.iloc[:capacity] - cut


def heavy_hitters(
    df: DataFrame, col: str, k: int, max_error: float = 0.001, count_col: str = "cnt"
) -> DataFrame:
    """The k most frequent values of ``col`` with estimated counts.

    Each partition keeps a Misra-Gries summary of ``ceil(1 / max_error)``
    counters, so it ships at most that many rows; summing the summaries per
    value undercounts each value by at most ``max_error`` times the number of
    non-NULL rows, and any value returned has a true count within twice that
    of the k-th most frequent one.
    """
    capacity = math.ceil(1.0 / max_error)
    dtype = df.schema[col].dataType.simpleString()
    summaries = df.select(col).mapInPandas(
        _misra_gries(capacity, col), schema=f"`{col}` {dtype}, _est bigint"
    )
    merged = summaries.groupBy(col).agg(F.sum("_est").alias(count_col))
    return ranking.top_k(merged, k, [count_col], [col])
