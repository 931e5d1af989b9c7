"""Session-level helpers: where durable intermediate data and job outputs go.

Lineage is cut with reliable checkpoints written below the folder the cluster
names in ``spark.checkpoint.dir``; job outputs default to a fresh folder next
to them. Nothing here ever writes to a machine-local temporary folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) before running jobs that cut lineage"
        )
    return root.rstrip("/")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/quarry-output/{name}-{uuid.uuid4().hex}"


def fresh_run_dir(parent: str) -> str:
    """A new folder for one run below ``parent``; the names of later runs sort after it."""
    return f"{parent.rstrip('/')}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing the rows as a Parquet table under the checkpoint root.

    Used where a DataFrame holds generated values (ranks, split labels) that
    must not change if a lost executor forces a recomputation. The rows are
    computed once and written columnar; the returned DataFrame reads them
    back, so every later use sees exactly the same rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/quarry-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
