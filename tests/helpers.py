"""Comparison helpers for tests: Spark results against DuckDB or expected rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "listings",
    "listing_feed",
    "artists",
    "creatures",
    "creature_types",
    "reviews",
    "regression_points",
)


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duck(data_dir)
    try:
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, max(digits - mag - 1, 0)) if mag >= 0 else round(v, digits)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
                continue
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                return False
        elif isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
            if not rows_close(list(x), list(y), rel, abs_tol):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(spark_rows, expected_rows, rel=1e-9, abs_tol=1e-9, ordered=False):
    got = [tuple(r) for r in spark_rows]
    exp = [tuple(r) for r in expected_rows]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got = sorted(got, key=lambda r: _key(_norm(r, 6)))
        exp = sorted(exp, key=lambda r: _key(_norm(r, 6)))
    for g, e in zip(got, exp):
        assert rows_close(g, e, rel, abs_tol), f"{g} != {e}"


def duck_columns(data_dir: str, sql: str) -> list[str]:
    con = duck(data_dir)
    try:
        return [d[0] for d in con.execute(sql).description]
    finally:
        con.close()


def assert_matches_sql(df, data_dir, sql, rel=1e-9, abs_tol=1e-9, ordered=False):
    assert df.columns == duck_columns(data_dir, sql)
    assert_same_rows(df.collect(), duck_rows(data_dir, sql), rel, abs_tol, ordered)
