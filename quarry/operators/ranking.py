"""Top-k, arg-max, ordered previews and per-group rankings.

Every ranking breaks ties by an explicit key, so results are repeatable.
``top_k`` compiles to ``TakeOrderedAndProject`` (each task keeps only its own
k best rows before one small merge). ``top_k_per_group`` ranks with
``row_number`` and a ``<= k`` filter, which Spark turns into a partial
``WindowGroupLimit`` before the shuffle, so even a group holding a third of
all rows sends at most k rows per map task to its final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_cols(cols) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, k: int, desc: Sequence, asc: Sequence = ()) -> DataFrame:
    """The k rows with the largest ``desc`` columns; ties broken by ``asc``."""
    order = [c.desc_nulls_last() for c in _as_cols(desc)]
    order += [c.asc_nulls_last() for c in _as_cols(asc)]
    return df.orderBy(*order).limit(k)


def ranked_top_k(df: DataFrame, k: int, desc: Sequence, asc: Sequence = ()) -> DataFrame:
    """``top_k`` with a first column ``rank``, 1 to k; only k rows are numbered."""
    order = [c.desc_nulls_last() for c in _as_cols(desc)]
    order += [c.asc_nulls_last() for c in _as_cols(asc)]
    rank = F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    return top_k(df, k, desc, asc).select(rank, *df.columns)


def top_k_per_group(
    df: DataFrame,
    group: Sequence,
    k: int,
    desc: Sequence,
    asc: Sequence = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Up to k rows per group, ranked 1..k by ``desc`` then ``asc``."""
    order = [c.desc_nulls_last() for c in _as_cols(desc)]
    order += [c.asc_nulls_last() for c in _as_cols(asc)]
    w = Window.partitionBy(*_as_cols(group)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def argmax_rows(df: DataFrame, measure: str) -> DataFrame:
    """Every row whose ``measure`` equals the global maximum; ties are kept.

    The maximum is a scalar subquery, so the table is scanned twice but never
    joined to itself and nothing is gathered on one task except one number.
    """
    top = df.agg(F.max(measure)).scalar()
    return df.where(F.col(measure) == top)


def head_tail(df: DataFrame, key: str, n: int, end_col: str = "end") -> DataFrame:
    """The first and last n rows by ``key``, tagged 'head' and 'tail'."""
    head = df.orderBy(F.col(key).asc()).limit(n).withColumn(end_col, F.lit("head"))
    tail = df.orderBy(F.col(key).desc()).limit(n).withColumn(end_col, F.lit("tail"))
    return head.unionByName(tail)


def top_k_distinct(df: DataFrame, k: int, desc: str, key: str) -> DataFrame:
    """The k distinct rows with the largest ``desc``, ties by ``key``; NULL ranks last."""
    spec = [(desc, True), (key, False)] + [(c, False) for c in df.columns if c not in (desc, key)]
    return _first_distinct(df, spec, k)


def head_distinct(df: DataFrame, key: str, n: int, descending: bool = False) -> DataFrame:
    """The n distinct rows with the smallest (or largest) ``key``."""
    spec = [(key, descending)] + [(c, False) for c in df.columns if c != key]
    return _first_distinct(df, spec, n)


def _after(spec: list[tuple[str, bool]], last) -> Column:
    """Rows strictly after ``last`` in the lexicographic order ``spec``.

    Matches Spark's default placement of NULL: first when ascending, last
    when descending.
    """
    cond = None
    same = F.lit(True)
    for (col, descending), value in zip(spec, last):
        c = F.col(col)
        v = F.lit(value)
        if descending:
            later = F.lit(False) if value is None else (c < v) | c.isNull()
        else:
            later = c.isNotNull() if value is None else c > v
        step = same & later
        cond = step if cond is None else cond | step
        same = same & c.eqNullSafe(v)
    return cond


def _first_distinct(df: DataFrame, spec: list[tuple[str, bool]], n: int) -> DataFrame:
    """The first n distinct rows in the order ``spec`` (which covers every column).

    Each pass takes the next rows strictly after the last row seen, so
    repeated rows are stepped over: one top-k pass in the usual case and at
    most n passes even if a single row is repeated a billion times. Only
    the n result rows reach the driver.
    """
    order = [F.col(c).desc() if d else F.col(c).asc() for c, d in spec]
    cols = [c for c, _ in spec]
    found: list = []
    last = None
    while len(found) < n:
        source = df if last is None else df.where(_after(spec, last))
        rows = source.select(*cols).orderBy(*order).limit(n - len(found)).collect()
        if not rows:
            break
        for r in rows:
            if not found or tuple(r) != tuple(found[-1]):
                found.append(r)
        last = tuple(rows[-1])
    schema = df.select(*cols).schema
    return df.sparkSession.createDataFrame(found[:n], schema).select(*df.columns)
