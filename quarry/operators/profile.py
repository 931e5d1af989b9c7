"""Column profiling: shape, missing and distinct counts, descriptive statistics.

Per-column results are computed in one aggregate over the table and turned
into one row per column with ``inline``, so each profile is a single scan
(and a second one for exact quartiles). NaN counts as missing in
floating-point columns, as NULL does everywhere; empty strings are values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.quantiles import QUARTILES, exact_quantiles


def _is_float(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType))


def present(df: DataFrame, col: str) -> Column:
    """The column with NaN turned into NULL, so both read as missing."""
    c = F.col(f"`{col}`")
    return F.nanvl(c, F.lit(None).cast("double")) if _is_float(df, col) else c


def _per_column(values: list[tuple[str, list[Column]]], names: list[str]) -> Column:
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(col).alias("column_name"), *[e.alias(n) for e, n in zip(exprs, names)])
                for col, exprs in values
            ]
        )
    )


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows (every row) and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(len(df.columns)).cast("int")
    )


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: n_missing, the number of NULL (or NaN) values."""
    cols = list(cols or df.columns)
    agg = df.agg(
        *[F.count_if(present(df, c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)]
    )
    return agg.select(
        _per_column([(c, [F.col(f"m{i}")]) for i, c in enumerate(cols)], ["n_missing"])
    )


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: n_distinct, the number of distinct non-missing values."""
    cols = list(cols or df.columns)
    agg = df.agg(*[F.count_distinct(present(df, c)).alias(f"d{i}") for i, c in enumerate(cols)])
    return agg.select(
        _per_column([(c, [F.col(f"d{i}")]) for i, c in enumerate(cols)], ["n_distinct"])
    )


def profile_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: n_distinct and n_missing."""
    cols = list(cols or df.columns)
    agg = df.agg(
        *[F.count_distinct(present(df, c)).alias(f"d{i}") for i, c in enumerate(cols)],
        *[F.count_if(present(df, c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)],
    )
    return agg.select(
        _per_column(
            [(c, [F.col(f"d{i}"), F.col(f"m{i}")]) for i, c in enumerate(cols)],
            ["n_distinct", "n_missing"],
        )
    )


def describe(df: DataFrame, cols: Sequence[str], approximate: bool = False) -> DataFrame:
    """Per numeric column: count, mean, std (sample), min, q25, q50, q75, max.

    The columns are unpivoted into (column position, value) rows. One aggregate
    gives moments, extremes and brackets for the quartiles, a second pass ranks
    the values inside these. Quartiles interpolate between order statistics at
    p * (count - 1), exactly unless ``approximate`` asks for ``percentile_approx``.
    Statistics are NULL for a column without values; std needs two values.
    """
    cols = list(cols)
    long = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(i).alias("_col"), present(df, c).cast("double").alias("value")) for i, c in enumerate(cols)])
        )
    )
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), "_col int, column_name string")
    v = F.col("value")
    stats = [
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")
    ]
    if approximate:
        found = long.groupBy("_col").agg(*stats, F.percentile_approx(v, list(QUARTILES.values()), 10000).alias("_q"))
        found = found.select("*", *[F.col("_q")[i].alias(n) for i, n in enumerate(QUARTILES)])
    else:
        found = exact_quantiles(long, "value", QUARTILES, ["_col"], stats, few_groups=True)
    out = F.broadcast(names).join(found, "_col", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        "min",
        *QUARTILES,
        "max",
    )
