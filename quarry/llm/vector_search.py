"""Exact nearest vectors by integer inner product, found by histogram selection.

Components are scaled and rounded down to integers, so every score is exact and
equal on every machine. Queries and candidates are dealt to cells of bounded size,
one for each pair of a query group and a candidate chunk, and each cell scores all
its pairs. The first passes keep no scores. They count them in histograms, which
Spark adds up over the cells; the bin that holds a query's k-th score is then split
again, until few scores lie in it or it is one score wide. The last pass returns
only scores from that bin on, at most k for each query and cell.

Vectors that are NULL, or hold NULL or non-finite components, take no part, nor do
rows without an id and vectors whose scaled length is 2^31 or more, as their scores
need not fit 64 bits. Missing components of a shorter vector count as 0. Rows with
the query's own id are never returned; other repeated rows are results of their own.
A query id with several vectors asks with the least of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

#: Components of the queries or candidates of one cell.
CELL = 2**19
#: A histogram has 2**LEVEL bins.
LEVEL = 12
#: Scores worked on at a time.
SCORES = 2**21


def _integers(column: pa.ChunkedArray, scale: float, width: int) -> np.ndarray:
    """Scaled vectors as one matrix of float64 integers, filled up with zeros."""
    lists = column.combine_chunks()
    size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), width))
    row = np.repeat(np.arange(len(lists)), size)
    at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    out[row, at] = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return out


def _scores(queries: pa.Table, found: pa.Table, scale: float, reach: int):
    """Blocks ``(query rows, scores + reach, own)`` of all pairs of a cell."""
    width = max((max(t["vector"].combine_chunks().value_lengths().to_pylist(), default=0) for t in (queries, found)), default=0)
    exact = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64
    a, b = (_integers(t["vector"], scale, width).astype(exact) for t in (queries, found))
    ids, others = queries["id"].to_numpy(), found["id"].to_numpy()
    step = max(1, SCORES // max(1, len(b)))
    for begin in range(0, len(a), step):
        rows = np.arange(begin, min(begin + step, len(a)))
        yield rows, (a[rows] @ b.T).astype(np.int64) + reach, ids[rows, None] == others


def _count(scale: float, reach: int, k: int):
    """Histograms of each query's open bin, from the top down to the cell's own k-th score."""

    def count(queries: pa.Table, found: pa.Table) -> pa.Table:
        parts = []
        bits, prefix, above = (queries[c].to_numpy() for c in ("bits", "prefix", "above"))
        for rows, score, own in _scores(queries, found, scale, reach):
            row, at = np.nonzero((score >> bits[rows, None] == prefix[rows, None]) & ~own)
            width = bits[rows[row]]
            bins = (score[row, at] & ((1 << width) - 1)) >> np.maximum(width - LEVEL, 0)
            table = np.bincount((row << LEVEL) + bins, minlength=len(rows) << LEVEL).reshape(len(rows), -1)[:, ::-1]
            higher = np.cumsum(table, axis=1) - table
            row, at = np.nonzero((table > 0) & (higher < k - above[rows, None]))
            parts.append((queries["id"].to_numpy()[rows[row]], (1 << LEVEL) - 1 - at, table[row, at]))
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(["id", "bin", "n"], columns)))

    return count


def _select(scale: float, reach: int, k: int):
    """The cell's best k candidates of each query among scores from its bound on."""

    def select(queries: pa.Table, found: pa.Table) -> pa.Table:
        parts = []
        low, others = queries["low"].to_numpy(), found["id"].to_numpy()
        for rows, score, own in _scores(queries, found, scale, reach):
            row, at = np.nonzero((score >= low[rows, None]) & ~own)
            value = score[row, at]
            order = np.lexsort((others[at], -value, row))
            row, at, value = row[order], at[order], value[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            parts.append((queries["id"].to_numpy()[rows[row[best]]], others[at[best]], value[best] - reach))
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))

    return select


def top_scores(
    queries: DataFrame, vectors: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best of ``vectors`` for each query, all if fewer.

    Equal scores go by ascending id. Both tables have a bigint id and an array of numbers.
    """

    def usable(df: DataFrame) -> DataFrame:
        scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
        rows = rows.where("id is not null and vector is not null").where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
        length = F.sqrt(F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x))
        return rows.withColumn("length", length).where(F.col("length") < 2.0**31)

    found = materialize(usable(vectors).withColumn("at", F.monotonically_increasing_id()))
    asked = materialize(usable(queries).groupBy("id").agg(F.min("vector").alias("vector"), F.max("length").alias("length")))
    shape = [F.count("*").alias("n"), F.max("length").alias("length"), F.max(F.size("vector")).alias("width")]
    q, c = asked.agg(*shape).first(), found.agg(*shape).first()
    reach = int((q.length or 0) * (c.length or 0)) + 1
    rows = max(1, CELL // max(q.width or 1, c.width or 1, 1))
    groups, chunks = -(-q.n // rows), -(-c.n // rows)

    deal = lambda key, n: F.pmod(F.xxhash64(key), F.lit(max(n, 1)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max(n, 1) - 1).cast("bigint")))
    dealt = found.select("id", "vector", deal("at", chunks).alias("chunk"), every(groups).alias("group"))

    def score(state: DataFrame, work, schema: str) -> DataFrame:
        """Apply ``work`` to every cell, the queries with the columns of ``state``."""
        some = asked.select("id", "vector").join(state, "id")
        some = some.withColumn("group", deal("id", groups)).withColumn("chunk", every(chunks))
        cells = some.groupBy("group", "chunk").cogroup(dealt.groupBy("group", "chunk"))
        return cells.applyInArrow(work, schema)

    bits = max(LEVEL, (2 * reach).bit_length())
    open_bins = asked.select("id", F.lit(bits).cast("bigint").alias("bits"), F.lit(0).cast("bigint").alias("prefix"), F.lit(0).cast("bigint").alias("above"))
    done = []
    while True:
        counts = score(open_bins, _count(scale, reach, k), "id bigint, bin bigint, n bigint").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        counts = counts.join(open_bins, "id")
        upto = F.col("above") + F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("bin")))
        # the bin of the k-th score, or the last one where a query has fewer candidates
        counts = counts.withColumn("upto", upto).where(F.col("upto") - F.col("n") < k)
        last = counts.groupBy("id").agg(F.min_by(F.struct("bin", "n", "upto", "bits", "prefix"), "bin").alias("last")).select("id", "last.*")
        level = materialize(
            last.select(
                "id",
                F.greatest(F.col("bits") - LEVEL, F.lit(0)).alias("bits"),
                F.expr(f"shiftleft(prefix, cast(least(bits, {LEVEL}) as int)) + bin").alias("prefix"),
                (F.col("upto") - F.col("n")).alias("above"),
                "upto",
            )
        )
        enough = f"bits = 0 or upto <= {4 * k}"
        done.append(level.where(enough).select("id", F.expr("shiftleft(prefix, cast(bits as int))").alias("low")))
        open_bins = level.where(f"not ({enough})").drop("upto")
        if open_bins.isEmpty():
            break
    bounds = done[0]
    for more in done[1:]:
        bounds = bounds.unionByName(more)
    best = score(bounds, _select(scale, reach, k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The 20 best embeddings for every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_scores(vectors.where("vec_id % 20 = 0"), vectors)
