"""Reading the catalogue tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reads are
lazy, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "listings",
    "listing_feed",
    "artists",
    "creatures",
    "creature_types",
    "reviews",
    "regression_points",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one catalogue table."""
    return spark.read.parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, names=TABLES) -> None:
    """Register tables as temp views so jobs can be written in Spark SQL."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
