"""Word and n-gram hashes of Arrow text columns, computed on the raw UTF-8 bytes.

Hashes are 64-bit, ignore the case of A-Z, and depend only on the text, so
every task on every machine agrees on them. Texts are cut into blocks of rows
of a few megabytes, which bounds the memory of a task; a longer text makes a
block of its own and is never cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

BLOCK_BYTES = 2_000_000

#: Word characters: all but ASCII white space; and letters, digits and non-ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTERS = np.ones(256, bool)
LETTERS[:0x80] = [chr(c).isalnum() for c in range(0x80)]

_rng = np.random.Generator(np.random.PCG64(20240607))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for n positions."""
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if n > 2 * BLOCK_BYTES:
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


@dataclass
class Words:
    """Words of a block of texts: row r has words ``rows[r]`` up to ``rows[r + 1]``."""

    hashes: np.ndarray
    rows: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)


def release_memory() -> None:
    """Give memory that is free, but kept for later use, back to the system.

    Workers live on between tasks, and several share a machine with Spark's own process.
    """
    pa.default_memory_pool().release_unused()
    # only the GNU C library has and needs this
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES, release: int | None = None
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have about ``size`` bytes at most.

    Free memory is given back at the end, and after every ``release`` bytes of text if given.
    """
    passed = 0
    for batch in batches:
        text = batch.column(column)
        if not len(text):
            continue
        ends = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(text), 0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(text):
            used = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, used + size, "right")))
            yield batch.slice(begin, end - begin)
            begin = end
            passed += int(ends[end - 1] - used)
            if release and passed >= release:
                release_memory()
                passed = 0
    batch = text = None
    release_memory()


def find_words(text: pa.Array, is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(data, starts, ends, rows)``: the column's bytes, where its words lie there, and each row's first word.

    NULL texts have no words.
    """
    text = pa.compute.fill_null(text.cast(pa.large_string()), "")
    edges = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    if not len(data):
        return data, np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(edges), np.int64)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = edges[(edges > 0) & (edges < len(data))]
    first[cuts] = inside[cuts + 1]
    last[cuts - 1] = inside[cuts]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return data, starts, ends, np.searchsorted(starts, edges)


def hash_words(text: pa.Array, is_word: np.ndarray = NOT_SPACE) -> Words:
    """Hash every word of a string column; NULL texts have none."""
    data, starts, ends, rows = find_words(text, is_word)
    power, inverse = power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=total[1:])
    return Words(mix((total[ends] - total[starts]) * inverse[starts]), rows)


def ngrams(words: Words, size: int) -> Words:
    """Hashes of all runs of ``size`` words; a shorter row is one run of all its words."""
    h, rows, counts = words.hashes, words.rows, words.counts
    ends = np.repeat(rows[1:], counts)
    at = np.arange(len(h))
    total = np.zeros(len(h), np.uint64)
    for j in range(min(size, len(h))):
        part = h[j:] * _PLACE[j % 256]
        total[: len(h) - j] += np.where(at[: len(h) - j] + j < ends[: len(h) - j], part, np.uint64(0))
    keep = (at + size <= ends) | (at == np.repeat(rows[:-1], counts))
    length = np.minimum(ends - at, size).astype(np.uint64)
    kept = np.concatenate([[0], np.cumsum(keep)])
    return Words(mix(total[keep] + length[keep]), kept[rows])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated ranges ``start, start + 1, ...`` of the given lengths."""
    total = np.cumsum(lengths)
    offset = np.repeat(starts - (total - lengths), lengths)
    return np.arange(total[-1] if len(total) else 0) + offset


def add_ends(words: Words, mark: int) -> Words:
    """The same words with one ``mark`` after each row's last word."""
    hashes = np.full(len(words.hashes) + len(words.counts), mark, np.uint64)
    hashes[np.arange(len(words.hashes)) + words.row_of()] = words.hashes
    return Words(hashes, words.rows + np.arange(len(words.rows)))


def run_hashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` words from each start, from prefix sums."""
    power, inverse = power_tables(max(len(hashes), 1))
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[: len(hashes)], out=total[1:])
    return mix((total[starts + size] - total[starts]) * inverse[starts])
