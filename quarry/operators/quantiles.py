"""Exact quantiles by selection, without sorting the table.

For p in [0, 1] and n non-missing values the quantile sits at position
p * (n - 1) of the sorted values, interpolated between its floor and ceiling.
A first pass brackets each quantile between two approximate ones, which have a
bounded rank error. A second pass counts values: those inside a bracket one by
one, all others only as one number for each gap between brackets. Partial sums
keep the shuffle to the few distinct values inside, and their running counts
are exact ranks. A value held by a third of the rows is one counted value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
#: Approximate quantiles are off by at most one in this many ranks; smaller groups need no brackets.
ACCURACY = 10_000


def _join_groups(left: DataFrame, right: DataFrame, group_cols: Sequence[str], few_groups: bool) -> DataFrame:
    """Add each group's one row of ``right``, where NULL is a group too.

    As a left join it never broadcasts ``left``, which may hold all values of the table.
    """
    if not group_cols:
        return left.join(F.broadcast(right), how="left")
    renamed = right.withColumnsRenamed({g: f"_right_{g}" for g in group_cols})
    same = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"_right_{g}")) for g in group_cols])
    return left.join(F.broadcast(renamed) if few_groups else renamed, same, "left").drop(*[f"_right_{g}" for g in group_cols])


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: dict[str, float],
    group_cols: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
    few_groups: bool = False,
) -> DataFrame:
    """One row per group that has values, with one column per named quantile.

    NULL and NaN values are skipped. ``aggregates`` over ``value_col`` are computed in the
    first pass and added to the row; with them, groups without values have a row too.
    With ``few_groups`` the groups are so few that a row of each fits in every task, and the values stay in place.
    """
    v = F.col(value_col).cast("double")
    values = df.select(*group_cols, F.when(~F.isnan(v), v).alias(value_col))
    v = F.col(value_col)
    margin = 3 / ACCURACY
    edges = [edge for p in probs.values() for edge in (max(p - margin, 0.0), min(p + margin, 1.0))]
    bounds = values.groupBy(*group_cols).agg(
        F.count(v).alias("_n"), F.min(v).alias("_min"), F.max(v).alias("_max"),
        F.percentile_approx(v, edges, ACCURACY).alias("_edges"), *aggregates,
    )
    few = F.col("_n") <= ACCURACY
    edge = lambda i: F.when(few, F.col("_max" if i % 2 else "_min")).otherwise(F.col("_edges")[i])
    brackets = bounds.select(*group_cols, "_n", *[edge(i).alias(f"_e{i}") for i in range(len(edges))])

    placed = _join_groups(values.where(v.isNotNull()), brackets, group_cols, few_groups)
    sides = [(F.col(f"_e{i}"), F.col(f"_e{i + 1}")) for i in range(0, len(edges), 2)]
    inside = reduce(Column.__or__, [v.between(low, high) for low, high in sides])
    # a value between brackets counts after the highest bracket below it
    gap = F.array_max(F.array(*[F.when(high < v, high) for _, high in sides]))
    counts = placed.groupBy(*group_cols, "_n", F.when(inside, v).otherwise(gap).alias("_at"), (~inside).alias("_gap")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    order = Window.partitionBy(*(group_cols or [F.lit(0)])).orderBy("_at", "_gap").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_upto", F.sum("_rows").over(order))

    def quantile(p: float) -> Column:
        at = F.lit(float(p)) * (F.col("_n") - 1)
        value = lambda rank: F.max(F.when((F.col("_upto") > rank) & (F.col("_upto") - F.col("_rows") <= rank), F.col("_at")))
        low, high = value(F.floor(at)), value(F.ceil(at))
        share = F.max(at - F.floor(at))
        return F.when(low == high, low).otherwise(low + (high - low) * share)

    found = counts.groupBy(*group_cols).agg(*[quantile(p).alias(name) for name, p in probs.items()])
    if not aggregates:
        return found.where(F.col(next(iter(probs))).isNotNull())
    return _join_groups(bounds.drop("_n", "_min", "_max", "_edges"), found, group_cols, few_groups)
