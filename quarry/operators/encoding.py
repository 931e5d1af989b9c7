"""Category handling: vocabularies, label codes, one-hot and multi-hot indicators.

A missing category is NULL or the empty string; it matches nothing and is
never part of a vocabulary. Values are compared exactly (case and spaces
matter). Indicator columns are built with one generator per row over the
(small, bounded) vocabulary, never with a join of rows against categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranks import exact_rank

#: Categories that become columns, by default; each widens every row.
MAX_VOCABULARY = 10000


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def category_union(df: DataFrame, cols: Sequence[str], out: str = "category") -> DataFrame:
    """Distinct values found in any of ``cols``, missing values excluded; one scan."""
    vals = df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(out))
    return vals.where(_present(F.col(out))).distinct()


def label_codes(df: DataFrame, col: str, name: str = "category", index: str = "index") -> DataFrame:
    """Number the distinct present values of ``col`` 0..k-1 in code-point order."""
    cats = df.select(F.col(col).alias(name)).where(_present(F.col(name))).distinct()
    ranked = exact_rank(cats, [name], rank_col=index)
    return ranked.select(name, F.col(index).cast("int"))


def vocabulary_list(
    vocab: DataFrame, value: str, order: str | None = None, max_size: int = MAX_VOCABULARY
) -> list[str]:
    """Bring a category list to the driver; raises if it has more than ``max_size`` entries."""
    rows = vocab.select(value, *([order] if order else [])).limit(max_size + 1).collect()
    if len(rows) > max_size:
        raise ValueError(f"vocabulary of {value} has more than {max_size} entries")
    if order:
        rows = sorted(rows, key=lambda r: r[1])
    return [r[0] for r in rows]


def indicator_counts(cols: Sequence[str], vocab: Sequence[str]) -> list[Column]:
    """For each vocabulary value, how many of ``cols`` equal it in the row (0..len(cols))."""
    return [
        sum((F.coalesce((F.col(c) == v).cast("int"), F.lit(0)) for c in cols), F.lit(0))
        for v in vocab
    ]


def one_hot_long(df: DataFrame, key: str, col: str, vocab: Sequence[str], name: str = "category") -> DataFrame:
    """(key, category, flag): 1 where ``col`` equals the category, for every listed category."""
    pairs = F.array(
        *[F.struct(F.lit(v).alias("c"), F.coalesce((F.col(col) == v).cast("int"), F.lit(0)).alias("f")) for v in vocab]
    )
    return df.select(key, F.inline(pairs)).select(key, F.col("c").alias(name), F.col("f").alias("flag"))


def multi_hot_long(df: DataFrame, key: str, cols: Sequence[str], vocab: Sequence[str], name: str = "category") -> DataFrame:
    """(key, category, any_flag, sum_flag) over several columns and one vocabulary."""
    counts = indicator_counts(cols, vocab)
    pairs = F.array(*[F.struct(F.lit(v).alias("c"), n.alias("s")) for v, n in zip(vocab, counts)])
    return df.select(key, F.inline(pairs)).select(
        key,
        F.col("c").alias(name),
        (F.col("s") > 0).cast("int").alias("any_flag"),
        F.col("s").cast("int").alias("sum_flag"),
    )


def assemble(cols: Sequence[Column | str]) -> Column:
    """Pack numeric columns into one array<double> feature column."""
    return F.array(*[(F.col(c) if isinstance(c, str) else c).cast("double") for c in cols])
