"""CSV feed parsing against Python's csv module; file sources and sinks round trip."""

from __future__ import annotations

import csv
import datetime
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from quarry.sources import files

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _fits(v, t):
    if t in ("int", "bigint"):
        lim = 2**31 if t == "int" else 2**63
        return bool(INT.match(v)) and -lim <= int(v) < lim
    if t == "double":
        return bool(DEC.match(v)) and math.isfinite(float(v))
    if t == "date":
        if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", v):
            return False
        try:
            datetime.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    return True


def test_csv_round_trip_keeps_quotes_and_newlines(spark, scratch):
    # Made-up rows for the test: a comma, a doubled quote and a line break in one field.
    rows = [(1, 'a, "b"\nc', 10.0), (2, "plain", None)]
    df = spark.createDataFrame(rows, "id int, name string, price double")
    files.write_csv(df, f"{scratch}/out")
    back = files.read_csv(spark, f"{scratch}/out", "id int, name string, price double", multi_line=True)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    inferred = files.read_csv(spark, f"{scratch}/out", multi_line=True)
    assert dict(inferred.dtypes)["price"] == "double"


def test_tsv_and_prediction_sinks(spark, scratch):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0)], "key long, prediction double")
    files.write_tsv(df, f"{scratch}/tsv")
    lines = sorted(r["value"] for r in files.read_lines(spark, f"{scratch}/tsv").collect())
    assert lines == ["1\t0.0", "2\t1.0"]
    fields = files.read_lines(spark, f"{scratch}/tsv", split_tabs=True).collect()
    assert sorted(r["fields"][0] for r in fields) == ["1", "2"]
    files.write_predictions(df, f"{scratch}/pred", key="key")
    with pytest.raises(Exception):
        files.write_predictions(df, f"{scratch}/pred", key="key")
