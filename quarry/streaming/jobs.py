"""Incremental versions of the counting jobs, fed by files as they arrive.

Each ``*_updates`` function turns a streaming source into a stateful
aggregation; each ``run_*`` function runs it to completion over the files
present (see ``quarry.streaming.runner``) and returns the current totals.
The totals equal the batch jobs' answers once every file is consumed,
whatever the order and batching of the files, and a restart from the same
checkpoint never counts a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import normalize_text, space_tokens
from quarry.operators import moments, tags
from quarry.sources import feed
from quarry.streaming.runner import latest, read_stream, run_append, run_updates


def tag_count_updates(artists: DataFrame) -> DataFrame:
    """Running occurrence count of every non-empty tag."""
    return tags.item_counts(artists, "tags_lastfm")


def document_frequency_updates(reviews: DataFrame) -> DataFrame:
    """Running number of reviews containing each token."""
    docs = reviews.select(space_tokens(normalize_text("Review")).alias("tokens"))
    words = docs.select(F.explode(F.array_distinct("tokens")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("df"))


def host_listing_updates(listings: DataFrame) -> DataFrame:
    """Running number of distinct listing ids per host; the state keeps the ids seen."""
    seen = listings.select("host_id", "id").dropDuplicates(["host_id", "id"])
    return seen.groupBy("host_id").agg(F.count(F.lit(1)).alias("n_listings"))


def price_moment_updates(lines: DataFrame) -> DataFrame:
    """Running count, mean and population variance of valid feed prices."""
    prices = feed.valid_prices(feed.parse_lines(lines), keep=())
    return prices.agg(*moments.moment_columns("price"))


def feed_rejects(lines: DataFrame) -> DataFrame:
    """Malformed feed lines (price-job rules) with file, line number and reason."""
    return feed.rejected_lines(feed.parse_lines(lines), feed.price_reason)


def _schema(spark: SparkSession, source: str):
    return spark.read.parquet(source).schema


def run_tag_counts(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    stream = read_stream(spark, source, _schema(spark, source), files_per_batch)
    run_updates(tag_count_updates(stream), output_dir, checkpoint_dir)
    return latest(spark, output_dir, ["tag"], ["cnt"])


def run_document_frequency(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    stream = read_stream(spark, source, _schema(spark, source), files_per_batch)
    run_updates(document_frequency_updates(stream), output_dir, checkpoint_dir)
    return latest(spark, output_dir, ["word"], ["df"])


def run_host_listing_counts(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    stream = read_stream(spark, source, _schema(spark, source), files_per_batch)
    run_updates(host_listing_updates(stream), output_dir, checkpoint_dir)
    return latest(spark, output_dir, ["host_id"], ["n_listings"])


def run_price_moments(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep feed price moments current; quarantine malformed lines as they arrive."""
    schema = _schema(spark, source)
    run_append(feed_rejects(read_stream(spark, source, schema, files_per_batch)), f"{output_dir}/rejects", f"{checkpoint_dir}/rejects")
    stream = read_stream(spark, source, schema, files_per_batch)
    run_updates(price_moment_updates(stream), f"{output_dir}/moments", f"{checkpoint_dir}/moments")
    return latest(spark, f"{output_dir}/moments", [], ["n", "mean", "variance"])
