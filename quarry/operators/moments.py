"""Mergeable moment summaries: count, mean and population variance.

A summary ``(n, mean, variance)`` can be computed per chunk (file, day,
district) and merged later without the raw rows:

    N = sum(n),  M = sum(n * mean) / N,  V = sum(n * (variance + (mean - M)^2)) / N

Spark's own ``avg`` / ``var_pop`` already aggregate this way (partial buffers
per task, merged after the shuffle), so the per-chunk summaries come from one
``groupBy`` and the merge is a second small aggregate. ``E[x^2] - E[x]^2``
is never used, since it cancels catastrophically for large values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def moment_columns(value: str | Column, n="n", mean="mean", variance="variance") -> list[Column]:
    """Aggregate expressions for count, mean and population variance of non-NULL values."""
    v = F.col(value) if isinstance(value, str) else value
    return [
        F.count(v).alias(n),
        F.avg(v).alias(mean),
        F.var_pop(v).alias(variance),
    ]


def moments(df: DataFrame, value: str | Column) -> DataFrame:
    """One row: n, mean and population variance; NULL moments when n = 0."""
    return df.agg(*moment_columns(value))


def partial_moments(df: DataFrame, value: str | Column, chunk: Sequence[str]) -> DataFrame:
    """One summary row per chunk; a chunk whose values are all NULL has n = 0."""
    return df.groupBy(*chunk).agg(*moment_columns(value))


def running_moments(summary: DataFrame, order_col: str) -> DataFrame:
    """``(step, order_col, n, mean, variance)``: the moments of each chunk and all before it.

    Chunks are range-partitioned by ``order_col`` and summed up within each partition;
    only one row per partition is summed up as a whole. Sums are taken around the
    overall mean, which keeps them small.
    """
    centre = summary.agg(F.sum(F.col("n") * F.col("mean")) / F.sum("n")).scalar()
    off = F.col("mean") - centre
    sums = {"step": F.lit(1), "n": F.col("n"), "s": F.col("n") * off, "q": F.col("n") * (F.col("variance") + off * off)}
    rows = summary.select(order_col, *[F.coalesce(v, F.lit(0)).alias(c) for c, v in sums.items()], centre.alias("centre"))
    rows = materialize(rows.repartitionByRange(order_col).withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(*[F.sum(c).alias(c) for c in sums])
    parts = parts.select("part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in sums])
    upto = Window.partitionBy("part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    total = {c: F.sum(c).over(upto) + F.col(f"{c}_before") for c in sums}
    rows = rows.join(parts, "part").select(order_col, "centre", *[v.alias(c) for c, v in total.items()])
    shift = F.col("s") / F.col("n")
    return rows.select(
        F.col("step").cast("int"), order_col, F.col("n").cast("long"),
        F.when(F.col("n") > 0, F.col("centre") + shift).alias("mean"),
        F.when(F.col("n") > 0, F.greatest(F.col("q") / F.col("n") - shift * shift, F.lit(0.0))).alias("variance"),
    )


def merge_moments(
    summary: DataFrame, n: str = "n", mean: str = "mean", variance: str = "variance"
) -> DataFrame:
    """Combine chunk summaries into one ``(n, mean, variance)`` row.

    Chunks with n = 0 are ignored. The overall mean is a scalar subquery, so
    the second pass needs no join.
    """
    parts = summary.where(F.col(n) > 0).select(
        F.col(n).cast("long").alias("_n"),
        F.col(mean).cast("double").alias("_m"),
        F.col(variance).cast("double").alias("_v"),
    )
    total = F.sum("_n")
    grand_mean = parts.agg((F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")).alias("_gm")).scalar()
    spread = F.sum(F.col("_n") * (F.col("_v") + F.pow(F.col("_m") - grand_mean, 2)))
    return parts.agg(
        F.coalesce(total, F.lit(0)).cast("long").alias("n"),
        (F.sum(F.col("_n") * F.col("_m")) / total).alias("mean"),
        (spread / total).alias("variance"),
    )
