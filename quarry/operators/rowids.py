"""Unique 64-bit row ids that stay the same every time a table is read.

For file-based tables the id is built from where the row is stored: the
file's position in the sorted list of the table's files (upper 24 bits) and
the row's index within its file (lower 40 bits), both read from Spark's
hidden ``_metadata`` column. Nothing is materialised, any read of the same
files gives the same ids, and no task sees more than its own split. The
file list is the only thing ranked as a whole (one row per file).

For other sources ``checkpointed_row_ids`` numbers rows with
``monotonically_increasing_id`` (which depends on partitioning) and cuts
lineage with a reliable checkpoint, so re-reading the result is stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

ROW_BITS = 40
#: File lists up to this length are broadcast, so that no row moves.
BROADCAST_FILES = 100_000


def file_row_ids(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Add ``id_col`` to a DataFrame read straight from Parquet files."""
    located = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = located.select("_file").distinct()
    numbered = files.withColumn("_file_no", F.row_number().over(Window.orderBy("_file")) - 1)
    if len(df.inputFiles()) <= BROADCAST_FILES:
        numbered = F.broadcast(numbered)
    out = located.join(numbered, "_file")
    row_id = F.shiftleft(F.col("_file_no").cast("long"), ROW_BITS) + F.col("_row")
    return out.withColumn(id_col, row_id).drop("_file", "_row", "_file_no")


def checkpointed_row_ids(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Add ``id_col`` to any DataFrame; the result is checkpointed to keep the ids."""
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))
