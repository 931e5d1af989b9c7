"""A bit table of fixed size that tells which 64-bit hashes may be in a table.

It lets map tasks drop most rows that a later exact join would drop anyway. Its
size never depends on the data, so it can always be broadcast; a fuller table
lets more rows pass and changes no result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26
_MASK = np.uint64((1 << BITS) - 1)


def _tables(batches):
    seen = np.zeros(1 << (BITS - 3), np.uint8)
    for batch in batches:
        at = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64) & int(_MASK)
        byte, bit = at >> 3, at & 7
        # one bit at a time, since a byte named twice in an assignment keeps one value
        for i in range(8):
            seen[byte[bit == i]] |= np.uint8(128 >> i)
    if seen.any():
        yield pa.RecordBatch.from_pydict({"bits": [seen.tobytes()]})


def _join_tables(batches):
    total = np.zeros(1 << (BITS - 3), np.uint8)
    for batch in batches:
        for bits in batch.column("bits"):
            total |= np.frombuffer(bits.as_buffer(), np.uint8)
    yield pa.RecordBatch.from_pydict({"bits": [total.tobytes()]})


def bit_table(hashes: DataFrame) -> Broadcast:
    """Broadcast bit table of the one non-NULL bigint column of ``hashes``.

    At most 16 tasks fill tables of 8 MB, and one more joins these, so the driver receives 8 MB.
    """
    tables = hashes.coalesce(16).mapInArrow(_tables, "bits binary").repartition(1)
    total = tables.mapInArrow(_join_tables, "bits binary").toArrow().column("bits")
    bits = np.frombuffer(total[0].as_buffer(), np.uint8) if len(total) else np.zeros(1 << (BITS - 3), np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bits)


def may_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & _MASK
    return (table[(at >> np.uint64(3)).astype(np.int64)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1 > 0


def maybe_in(table: Broadcast, key: Column) -> Column:
    """Whether the table may contain the bigint ``key``."""

    @F.arrow_udf("boolean")
    def found(hashes: pa.Array) -> pa.Array:
        return pa.array(may_contain(table.value, hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

    return found(key)


def split_rows(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose bigint ``key`` may be in the one column of ``keys``, and all others.

    Only the first part needs a join with ``keys``, so wide rows that have no match are not shuffled.
    """
    there = maybe_in(bit_table(keys), key)
    return rows.where(there), rows.where(~there)
