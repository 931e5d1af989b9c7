"""Running incremental (streaming) aggregations to completion and reading their results.

A job is a streaming DataFrame with a stateful aggregation. ``run_updates``
starts it with ``trigger(availableNow=True)``: it consumes every file present
in the source, in micro-batches, and stops. Running totals live in the state
store under the checkpoint folder, so a stopped job restarted with the same
checkpoint resumes where it stopped and never counts a file twice.

Each micro-batch writes only the keys it changed (update mode) into its own
folder ``epoch=<n>``; a retried batch rewrites the same folder, so the sink is
idempotent. ``latest`` reads the newest value of every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def source_glob(data_dir: str, name: str) -> str:
    """A path pattern matching exactly the files of one table (file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _batch_writer(output_dir: str):
    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/epoch={epoch}")

    return write_batch


def run_updates(updates: DataFrame, output_dir: str, checkpoint_dir: str, mode: str = "update") -> None:
    """Run a streaming aggregation over all available input, writing changed rows per batch."""
    query = (
        updates.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_batch_writer(output_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def start_updates(
    updates: DataFrame, output_dir: str, checkpoint_dir: str, every: str = "1 minute", mode: str = "update"
) -> StreamingQuery:
    """Keep a streaming aggregation running, picking up new files every ``every``.

    Same sink and checkpoint layout as ``run_updates``, so a job can switch
    between the two and ``latest`` reads either.
    """
    return (
        updates.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_batch_writer(output_dir))
        .trigger(processingTime=every)
        .start()
    )


def run_append(rows: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Run a stateless stream (e.g. quarantined lines) into a Parquet folder, exactly once."""
    query = (
        rows.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest(spark: SparkSession, output_dir: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest value of every key across all written batches."""
    df = spark.read.parquet(output_dir)
    newest = F.max_by(F.struct(*values), F.col("epoch")).alias("_v")
    if keys:
        agg = df.groupBy(*keys).agg(newest)
    else:
        agg = df.agg(newest)
    return agg.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
