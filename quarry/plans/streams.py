"""The streaming jobs run over the catalogue tables as their sources.

Each job streams one table (every file it has), keeps its state under a new
checkpoint folder below the session's checkpoint root, and returns the
totals after consuming everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import fresh_output_dir
from quarry.streaming import jobs
from quarry.streaming.runner import source_glob


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_output_dir(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def streaming_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running tag occurrence counts as artist rows arrive."""
    out, ckpt = _dirs(spark, "stream-tag-counts")
    return jobs.run_tag_counts(spark, source_glob(data_dir, "artists"), out, ckpt)


def streaming_review_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running document frequency of review tokens as reviews arrive."""
    out, ckpt = _dirs(spark, "stream-review-df")
    return jobs.run_document_frequency(spark, source_glob(data_dir, "reviews"), out, ckpt)


def streaming_host_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct listings per host as listing rows arrive; repeats never add."""
    out, ckpt = _dirs(spark, "stream-host-listings")
    return jobs.run_host_listing_counts(spark, source_glob(data_dir, "listings"), out, ckpt)


def streaming_price_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running feed price moments as feed files arrive."""
    out, ckpt = _dirs(spark, "stream-price-moments")
    return jobs.run_price_moments(spark, source_glob(data_dir, "listing_feed"), out, ckpt)
