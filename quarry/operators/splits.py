"""Seeded, repeatable splits: exact-size train/test, k-fold and stratified k-fold.

Rows are shuffled by ``xxhash64(seed, key)`` with the key as tie-break, then
ranked exactly (``hash_rank``), so the assignment depends only on the seed
and the keys, never on partitioning, and split sizes are exact (unlike
``randomSplit``). Keys must be unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranks import hash_rank


def _shuffled_rank(df: DataFrame, key: str, seed: int, group: list[str]) -> tuple[DataFrame, DataFrame]:
    return hash_rank(df, key, seed, group, rank_col="_rank")


def train_test_split(
    df: DataFrame, key: str, seed: int, train_fraction: float = 0.75, train_size: int | None = None
) -> DataFrame:
    """Add ``split``: exactly ``train_size`` (or floor(fraction * n)) rows 'train', the rest 'test'."""
    ranked, sizes = _shuffled_rank(df, key, seed, [])
    n = sizes.select(F.sum("_n")).scalar()
    cut = F.lit(int(train_size)) if train_size is not None else F.floor(n * F.lit(float(train_fraction)))
    return ranked.withColumn("split", F.when(F.col("_rank") < cut, "train").otherwise("test")).drop("_rank")


def kfold_assign(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """Add ``fold``: k folds of floor(n / k) rows each; the n mod k leftovers get NULL.

    Fewer rows than folds, also none, raise an error when the plan runs.
    """
    ranked, sizes = _shuffled_rank(df, key, seed, [])
    n = sizes.select(F.sum("_n")).scalar()
    size = F.floor(n / F.lit(k))
    fold = F.when(F.col("_rank") < size * k, F.floor(F.col("_rank") / size))
    folds = ranked.withColumn("fold", fold.cast("int")).drop("_rank")
    # one row even for an empty table, which raises or is dropped
    total = sizes.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_total"))
    failed = F.when(F.col("_total") < k, F.raise_error(F.lit(f"k-fold needs at least {k} rows"))).isNotNull()
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in folds.schema]
    return folds.union(total.where(failed).select(*columns))


def stratified_kfold(df: DataFrame, key: str, label: str, k: int, seed: int) -> DataFrame:
    """Add ``fold`` 0..k-1 to every row; within each label, fold sizes differ by at most one."""
    ranked, _ = _shuffled_rank(df, key, seed, [label])
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_rank")


def even_folds(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """Add ``fold`` 0..k-1 to every row; fold sizes differ by at most one."""
    ranked, _ = _shuffled_rank(df, key, seed, [])
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_rank")
