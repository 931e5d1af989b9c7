"""Matrix blocks for iterative optimisers.

Rows of (features, label[, fold, weight]) are packed, without a shuffle, into
blocks that fit in a processor cache: one DataFrame row per block holding the
row-major matrix as bytes, in the narrowest number type that keeps every
value exactly (kernels always get float64). The blocks are cached once; every
optimiser pass then runs a NumPy kernel over each block (level-3 BLAS instead
of per-row work) and sums the kernels' fixed-size partial results. Only those
partial sums, never rows, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 19
_COLLECT_PARTIALS_UP_TO = 64

BLOCK_SCHEMA = "n int, d int, x binary, y binary, fold binary, w binary"


#: Number types of a stored array, told apart by their size.
_TYPES = {np.dtype(t).itemsize: np.dtype(t) for t in ("<i1", "<i2", "<f4", "<f8")}


def _narrow(values: np.ndarray) -> bytes:
    """The float64 values in the smallest type that holds all of them exactly."""
    with np.errstate(invalid="ignore", over="ignore"):
        for dtype in _TYPES.values():
            small = values.astype(dtype)
            if np.array_equal(small, values):
                return small.tobytes()
    return values.tobytes()


def _widen(data, n: int) -> np.ndarray:
    """The ``n`` stored values as float64."""
    return np.frombuffer(data, _TYPES[len(data) // n]).astype(np.float64)


def _packer(d_hint: int | None):
    def pack(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.asarray(np.stack(pdf["features"].to_numpy()), dtype=np.float64)
            d = X.shape[1]
            rows = max(1, BLOCK_BYTES // (8 * (d + 3)))
            y = pdf["label"].to_numpy(dtype=np.float64)
            fold = pdf["fold"].fillna(-1).to_numpy(dtype=np.int32)
            w = pdf["weight"].to_numpy(dtype=np.float64)
            out = []
            for s in range(0, len(y), rows):
                e = min(s + rows, len(y))
                out.append(
                    (
                        e - s,
                        d,
                        _narrow(X[s:e]),
                        _narrow(y[s:e]),
                        fold[s:e].tobytes(),
                        _narrow(w[s:e]),
                    )
                )
            yield pd.DataFrame(out, columns=["n", "d", "x", "y", "fold", "w"])

    return pack


def to_blocks(
    df: DataFrame,
    features: str = "features",
    label: str = "label",
    fold: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Pack rows into cached matrix blocks; call ``release`` when done.

    The cached blocks are coalesced (without a shuffle) to at most Spark's
    advisory partition size, and to an eighth of it while the cluster has cores
    left, so a small feature table is not spread over more tasks than its size
    warrants and a large one keeps many.
    """
    rows = df.select(
        F.col(features).cast("array<double>").alias("features"),
        F.col(label).cast("double").alias("label"),
        (F.col(fold).cast("int") if fold else F.lit(None).cast("int")).alias("fold"),
        (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("weight"),
    )
    packed = rows.mapInPandas(_packer(None), BLOCK_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
    size = packed.agg(F.sum(F.col("n") * (8 * F.col("d") + 20).cast("long"))).first()[0] or 0
    current = packed.rdd.getNumPartitions()
    share = size / _partition_bytes(packed.sparkSession)
    cores = packed.sparkSession.sparkContext.defaultParallelism
    wanted = max(1, min(current, max(math.ceil(share), min(cores, math.ceil(8 * share)))))
    if wanted < current:
        blocks = packed.coalesce(wanted).persist(StorageLevel.MEMORY_AND_DISK)
        blocks.count()
        packed.unpersist()
    else:
        blocks = packed
    blocks._quarry_partitions = wanted
    return blocks


def _partition_bytes(spark) -> int:
    """Spark's advisory partition size, the same target AQE uses for shuffles."""
    value = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    text = str(value).strip().lower().rstrip("b")
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(text)


def release(blocks: DataFrame) -> None:
    blocks.unpersist()


def unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    n, d, x, y, fold, w = row
    return _widen(x, n * d).reshape(n, d), _widen(y, n), np.frombuffer(fold, dtype=np.int32), _widen(w, n)


Kernel = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def block_sum(blocks: DataFrame, kernel: Kernel, width: int) -> np.ndarray:
    """Sum ``kernel(X, y, fold, w)`` (a length-``width`` vector) over all blocks.

    Each task folds its blocks into one partial vector, shipped as raw
    float64 bytes. Up to 64 partials are summed on the driver; more are
    first summed in groups of 64 by a second Spark stage, so the driver
    never receives more than 64 vectors whatever the partition count.
    """

    def run(batches):
        acc = np.zeros(width)
        seen = False
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                acc += kernel(*unpack(row))
                seen = True
        if seen:
            yield pd.DataFrame({"v": [acc.tobytes()]})

    partials = blocks.mapInPandas(run, "v binary")
    parts = getattr(blocks, "_quarry_partitions", None) or blocks.rdd.getNumPartitions()
    if parts > _COLLECT_PARTIALS_UP_TO:
        partials = partials.repartition(_COLLECT_PARTIALS_UP_TO).mapInPandas(_add_partials(width), "v binary")
    rows = partials.collect()
    return np.sum([np.frombuffer(r["v"], dtype=np.float64) for r in rows], axis=0) if rows else np.zeros(width)


def as_rdd(blocks: DataFrame) -> RDD:
    """The blocks as a cached RDD for ``rdd_sum``; unpersist it when done.

    A pass over it needs no query plan and no Arrow conversion, which pays off over
    hundreds of passes.
    """
    return blocks.select("n", "d", "x", "y", "fold", "w").rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)


def rdd_sum(rows: RDD, kernel: Kernel, width: int) -> np.ndarray:
    """Same as ``block_sum`` over the RDD that ``as_rdd`` returns."""

    def run(part):
        acc = np.zeros(width)
        for row in part:
            acc += kernel(*unpack(row))
        yield acc

    partials = rows.mapPartitions(run)
    if rows.getNumPartitions() > _COLLECT_PARTIALS_UP_TO:
        return partials.treeReduce(np.add)
    return np.sum(partials.collect(), axis=0) if rows.getNumPartitions() else np.zeros(width)


def _add_partials(width: int):
    def add(batches):
        acc = np.zeros(width)
        seen = False
        for pdf in batches:
            for v in pdf["v"]:
                acc += np.frombuffer(v, dtype=np.float64)
                seen = True
        if seen:
            yield pd.DataFrame({"v": [acc.tobytes()]})

    return add


def block_moments(blocks: DataFrame, d: int, ddof: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Per-feature mean and standard deviation over all cached blocks.

    Two passes: the means first, then the sums of squared deviations from
    them, which avoids the cancellation of a one-pass sum of squares.
    """
    sums = block_sum(blocks, lambda X, y, f, w: np.concatenate([X.sum(axis=0), [X.shape[0]]]), d + 1)
    n = sums[-1]
    if n == 0:
        return np.zeros(d), np.zeros(d)
    mean = sums[:d] / n
    spread = block_sum(blocks, lambda X, y, f, w: ((X - mean) ** 2).sum(axis=0), d)
    std = np.sqrt(spread / (n - ddof)) if n - ddof > 0 else np.zeros(d)
    return mean, std


def fold_moments(blocks: DataFrame, d: int, k: int, ddof: int = 1) -> list[tuple[np.ndarray, np.ndarray]]:
    """Mean and standard deviation of each feature over all rows outside fold 0, 1, ... k - 1, and over all rows.

    One pass sums every fold's values and squares, both around one row of the table, which
    keeps the sums small; the rows outside a fold are the total without that fold's sums.
    """
    some = blocks.select("n", "d", F.expr("substring(x, 1, int(octet_length(x) div n))").alias("x")).first()
    if some is None:
        return [(np.zeros(d), np.zeros(d))] * (k + 1)
    centre = _widen(some["x"], d)

    def kernel(X, y, fold, w):
        Z = X - centre
        member = (fold == np.arange(-1, k)[:, None]).astype(float)
        return (member @ np.hstack([np.ones((len(Z), 1)), Z, Z * Z])).ravel()

    sums = block_sum(blocks, kernel, (k + 1) * (2 * d + 1)).reshape(k + 1, -1)
    out = []
    for part in [*(sums.sum(axis=0) - sums[1:]), sums.sum(axis=0)]:
        n, s, q = part[0], part[1 : d + 1], part[d + 1 :]
        spread = q - s * s / max(n, 1)
        # what rounding leaves of a constant feature is no spread
        spread = np.where(spread > 1e-13 * q, spread, 0.0)
        out.append((centre + s / n if n else np.zeros(d), np.sqrt(spread / (n - ddof)) if n > ddof else np.zeros(d)))
    return out
