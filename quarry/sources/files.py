"""File sources and sinks: CSV with a header, text lines, TSV results, predictions.

CSV is read with RFC 4180 quoting (``escape='"'``) and ``FAILFAST`` by
default, so a malformed record stops the job instead of turning into NULLs.
``multiLine`` is opt-in: it allows quoted line breaks but stops Spark from
splitting a file across tasks.

Sinks write into a folder that must not exist yet unless ``overwrite`` is
asked for explicitly; jobs in this library give them fresh folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read CSV files with a header; infer types only when no schema is given."""
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("mode", mode)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    reader = reader.option("multiLine", multi_line)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str, split_tabs: bool = False) -> DataFrame:
    """Text files as one row per line (``value``), or as an array of tab-separated fields."""
    lines = spark.read.text(path)
    if split_tabs:
        return lines.select(F.split("value", "\t", -1).alias("fields"))
    return lines


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def write_tsv(df: DataFrame, path: str, overwrite: bool = False, single_file: bool = True) -> None:
    """Tab-separated results without a header."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(_mode(overwrite)).option("sep", "\t").option("header", False).csv(path)


def read_latest_tsv(spark: SparkSession, parent: str, name: str, schema: StructType | str) -> DataFrame:
    """The tab-separated results ``name`` of the latest run below ``parent``.

    Every run writes a folder of its own, so a new result takes the place of the old one
    as soon as it is complete, and nothing below ``parent`` is ever removed.
    """
    rows = spark.read.schema(schema).option("sep", "\t").csv(f"{parent.rstrip('/')}/run-*/{name}")
    run = F.regexp_extract("_metadata.file_path", r"/(run-[^/]+)/[^/]+/[^/]+$", 1)
    rows = rows.select("*", run.alias("_run"))
    return rows.where(F.col("_run") == rows.agg(F.max("_run")).scalar()).drop("_run")


def write_csv(df: DataFrame, path: str, overwrite: bool = False, header: bool = True) -> None:
    """CSV with RFC 4180 quoting, so commas, quotes, line breaks and edge blanks round-trip.

    NULL is written as an empty field and the empty string as ``""``.
    """
    (
        df.write.mode(_mode(overwrite))
        .option("header", header)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


def write_predictions(df: DataFrame, path: str, key: str | None, prediction: str = "prediction", overwrite: bool = False) -> None:
    """One prediction per line; the key is kept by default, since part files have no row order."""
    cols = [key, prediction] if key else [prediction]
    df.select(*cols).write.mode(_mode(overwrite)).option("header", False).csv(path)
