"""Delimited tag lists: exploding, counting and co-occurrence.

Items are taken exactly as written: not trimmed, not case-folded and not
de-duplicated within a list, so ``rock`` and `` rock`` are different tags and a
tag repeated in one list counts twice. Only empty items are dropped. Trimming
and case folding are opt-in.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_items(col: str | Column, sep: str = ";") -> Column:
    """Split a delimited string into its items (the separator is literal)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, re.escape(sep), -1)


def clean_item(item: Column, trim: bool = False, fold_case: bool = False) -> Column:
    if trim:
        item = F.regexp_replace(item, r"(?U)^\s+|\s+$", "")
    if fold_case:
        item = F.lower(item)
    return item


def explode_items(
    df: DataFrame,
    col: str,
    keep: list[str],
    item_col: str = "tag",
    sep: str = ";",
    pos_col: str | None = None,
    trim: bool = False,
    fold_case: bool = False,
) -> DataFrame:
    """One row per non-empty item of ``col``, keeping the ``keep`` columns.

    ``pos_col`` (1-based) is the item's position among all items of the
    split, empty ones included. NULL lists give no rows.
    """
    items = split_items(col, sep)
    if pos_col:
        exploded = df.select(*keep, F.posexplode(items).alias("_pos", "_item"))
        exploded = exploded.withColumn(pos_col, (F.col("_pos") + 1).cast("int"))
    else:
        exploded = df.select(*keep, F.explode(items).alias("_item"))
    exploded = exploded.withColumn(item_col, clean_item(F.col("_item"), trim, fold_case))
    out = [*keep] + ([pos_col] if pos_col else []) + [item_col]
    return exploded.where(F.col(item_col) != "").select(*out)


def item_counts(
    df: DataFrame,
    col: str,
    item_col: str = "tag",
    count_col: str = "cnt",
    sep: str = ";",
    trim: bool = False,
    fold_case: bool = False,
) -> DataFrame:
    """Occurrence count of every non-empty item (partial aggregation map-side)."""
    items = explode_items(df, col, [], item_col, sep, trim=trim, fold_case=fold_case)
    return items.groupBy(item_col).agg(F.count(F.lit(1)).alias(count_col))


def top_cooccurring_pairs(
    df: DataFrame,
    items_col: str,
    k: int,
    item_name: str = "item",
    count_name: str = "n_keys",
    start: int = 128,
) -> DataFrame:
    """The k unordered pairs of distinct items found together in the most rows.

    ``df`` has one row per key with an array of items (repeats and empty
    items allowed; each pair counts once per row). A pair occurs in at most as
    many rows as its rarer item. So the k-th best pair among the ``start`` most
    widespread items gives a bound, and only items found in at least that many
    rows can be part of the answer. The driver receives the k best pairs alone.
    """
    names = [f"{item_name}_a", f"{item_name}_b"]
    lists = df.select(F.array_distinct(F.filter(items_col, lambda x: x != "")).alias("_items")).persist()
    items = lists.select(F.explode("_items").alias("_item")).groupBy("_item").agg(F.count("*").alias("_n")).persist()
    try:
        widest = items.orderBy(F.desc("_n"), "_item").limit(start)
        rows = _best_pairs(lists, widest, k, names, count_name).collect()
        bound = rows[-1][count_name] if len(rows) == k else 1
        best = _best_pairs(lists, items.where(F.col("_n") >= bound), k, names, count_name)
        return df.sparkSession.createDataFrame(best.collect(), best.schema)
    finally:
        lists.unpersist()
        items.unpersist()


def _best_pairs(lists: DataFrame, items: DataFrame, k: int, names: list[str], count_name: str) -> DataFrame:
    """The k pairs of the given items that occur in the most lists."""
    rows = lists.withColumn("_row", F.monotonically_increasing_id()).select("_row", F.explode("_items").alias("_item"))
    kept = rows.join(items, "_item", "left_semi").groupBy("_row").agg(F.array_sort(F.collect_set("_item")).alias("_kept"))

    def with_later(x: Column, i: Column) -> Column:
        return F.transform(F.slice("_kept", i + 2, F.size("_kept")), lambda y: F.struct(x.alias("a"), y.alias("b")))

    pairs = kept.select(F.explode(F.flatten(F.transform("_kept", with_later))).alias("_pair"))
    counts = pairs.groupBy(*[F.col(f"_pair.{c}").alias(n) for c, n in zip("ab", names)]).agg(F.count("*").alias(count_name))
    return counts.orderBy(F.desc(count_name), *names).limit(k)
