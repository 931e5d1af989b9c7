"""Exact ranks over a total order without a single-partition window.

Both functions give each row its 0-based position in a total order
(optionally within groups) and never route a whole group through one task:

- ``hash_rank`` orders rows by a seeded 64-bit hash of a unique key. The hash
  is uniform, so cutting its range into equal buckets gives balanced buckets
  with no sampling at all: ranks are a pure function of the seed and the
  keys, identical on every recomputation and under any partitioning.
- ``exact_rank`` orders rows by arbitrary columns. Rows are range-partitioned
  (Spark samples the bounds), sorted and numbered within each partition,
  then written once as a table under the checkpoint root, so that every
  later read sees the same partitions.

In both, a table with one row per (bucket, group) holds the counts; its
running sums are the offsets, and it is small even when one group holds a
third of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

_POS_BITS = 33


def _offsets(counts: DataFrame, bucket: str, group_cols: Sequence[str]) -> DataFrame:
    before = Window.partitionBy(*group_cols).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))


def _attach(rows: DataFrame, offsets: DataFrame, bucket: str, group_cols: Sequence[str]) -> DataFrame:
    renamed = offsets.select(
        F.col(bucket).alias("_o_b"), *[F.col(g).alias(f"_o_{g}") for g in group_cols], *[
            c for c in offsets.columns if c not in (bucket, *group_cols)
        ]
    )
    cond = [F.col(bucket) == F.col("_o_b")]
    cond += [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group_cols]
    if not group_cols:
        renamed = F.broadcast(renamed)
    out = rows.join(renamed, cond)
    return out.drop("_o_b", *[f"_o_{g}" for g in group_cols])


def hash_rank(
    df: DataFrame,
    key: str,
    seed: int,
    group_cols: Sequence[str] = (),
    rank_col: str = "rank",
    buckets: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Rank rows by ``(xxhash64(seed, key), key)`` within groups; ``key`` must be unique.

    Returns the ranked rows and the group sizes (``group_cols``, ``_n``).
    """
    spark = df.sparkSession
    n_buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    unit = (h.cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    bucket = F.least(F.floor(unit * n_buckets), F.lit(n_buckets - 1)).cast("int")
    keyed = df.withColumn("_h", h).withColumn("_b", bucket)
    counts = keyed.groupBy("_b", *group_cols).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = _offsets(counts, "_b", group_cols).drop("_cnt")
    within = Window.partitionBy("_b", *group_cols).orderBy("_h", key)
    numbered = keyed.withColumn("_pos", F.row_number().over(within) - 1)
    ranked = _attach(numbered, offsets, "_b", group_cols)
    ranked = ranked.withColumn(rank_col, F.col("_offset") + F.col("_pos")).drop("_h", "_b", "_pos", "_offset")
    sizes = counts.groupBy(*group_cols).agg(F.sum("_cnt").alias("_n"))
    return ranked, sizes


def exact_rank(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the row's 0-based rank by ``order_cols`` within ``group_cols``."""
    return exact_rank_with_sizes(df, order_cols, group_cols, rank_col, num_partitions)[0]


def exact_rank_with_sizes(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Like ``exact_rank``, also returning the group sizes (``group_cols``, ``_n``).

    Tied rows get distinct consecutive ranks in an unspecified order; add a
    unique key to ``order_cols`` where that matters.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    ranged = materialize(
        ranged.withColumn("_part", F.shiftright("_mid", _POS_BITS))
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.shiftright("_mid", _POS_BITS), _POS_BITS))
        .drop("_mid")
    )
    counts = ranged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first")
    )
    offsets = _offsets(counts, "_part", group_cols).drop("_cnt")
    out = _attach(ranged, offsets, "_part", group_cols)
    out = out.withColumn(rank_col, F.col("_offset") + F.col("_pos") - F.col("_first"))
    sizes = counts.groupBy(*group_cols).agg(F.sum("_cnt").alias("_n"))
    return out.drop("_part", "_pos", "_offset", "_first"), sizes
