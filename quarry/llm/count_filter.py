"""Log-frequency Bloom filter: approximate counts of 64-bit keys in a few bytes each.

Counts are rounded to steps of ``STEP``, which leaves those up to 7 exact. The
steps are numbered from the most common one; a key of step ``s`` is entered
``s + 1`` times, each time under another hash. A lookup probes these hashes one
after the other until one is missing, so most keys take few probes.

An entry sets ``MARKS`` bits of one 64-bit word. A key that was never entered is
mistaken for one of the most common step in about one of a thousand cases. The
filter grows with its keys up to ``MAX_SEGMENTS`` segments of half a megabyte,
which makes it fit for a broadcast; beyond that it only errs more often.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import mix

STEP = 1.2
MARKS = 8
SEGMENT_WORDS = 1 << 16
#: Entries for each segment, at some 20 bits each.
SEGMENT_ENTRIES = 200_000
MAX_SEGMENTS = 64


def rounded(count: Column) -> Column:
    """A count rounded to the nearest power of ``STEP``; 0 stays 0."""
    power = F.pow(F.lit(STEP), F.round(F.log(count) / math.log(STEP)))
    return F.when(count > 0, F.round(power)).otherwise(0).cast("bigint")


def _places(keys: np.ndarray, step: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Word within its segment, and bits of that word, for each key's entry of the given step."""
    h = mix(keys + np.uint64(0x9E3779B97F4A7C15) * np.atleast_1d(np.asarray(step, np.uint64) + np.uint64(1)))
    bits = np.zeros(len(h), np.uint64)
    for i in range(MARKS):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * i)) & np.uint64(63))
    return (h >> np.uint64(48)).astype(np.int64), bits


@dataclass
class CountFilter:
    """``steps``: rounded counts from the most common one; ``words``: one row of bits for each segment."""

    steps: np.ndarray
    words: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Rounded count of each key, -1 for keys that were not entered."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        segment = (keys % np.uint64(len(self.words))).astype(np.int64)
        for step, count in enumerate(self.steps):
            word, bits = _places(keys[left], step)
            left = left[self.words[segment[left], word] & bits == bits]
            if not len(left):
                break
            found[left] = count
        return found


def build_filter(counts: DataFrame) -> CountFilter:
    """Filter of a stored table ``(key, count)`` of distinct keys; the driver receives its bits only."""
    counts = counts.select("key", rounded(F.col("count")).alias("count"))
    common = counts.groupBy("count").agg(F.count("*").alias("keys")).orderBy(F.desc("keys"), "count").collect()
    steps = np.array([r["count"] for r in common], np.int64)
    entries = sum(r["keys"] * (i + 1) for i, r in enumerate(common))
    segments = min(1 + entries // SEGMENT_ENTRIES, MAX_SEGMENTS)
    by_count = np.argsort(steps)

    def fill(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy().view(np.uint64)
        times = by_count[np.searchsorted(steps[by_count], table.column("count").to_numpy())] + 1
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        words = np.zeros(SEGMENT_WORDS, np.uint64)
        np.bitwise_or.at(words, *_places(np.repeat(keys, times), step))
        return pa.table({"segment": table.column("segment")[:1], "words": pa.array([words.tobytes()], pa.binary())})

    # the remainder of the key as an unsigned number
    high, low = F.shiftrightunsigned("key", 32), F.col("key").bitwiseAND(0xFFFFFFFF)
    segment = ((high % segments) * (2**32 % segments) + low) % segments
    filled = counts.withColumn("segment", segment).groupBy("segment").applyInArrow(fill, "segment bigint, words binary").toArrow()
    words = np.zeros((segments, SEGMENT_WORDS), np.uint64)
    for at, bits in zip(filled.column("segment").to_pylist(), filled.column("words")):
        words[at] = np.frombuffer(bits.as_buffer(), np.uint64)
    return CountFilter(steps, words)
