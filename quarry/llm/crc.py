"""CRC-32 of many short byte strings at once, also of strings joined together.

The checksum of a string followed by n more bytes is linear in its own checksum,
so tables for each number of bytes join the checksums of words to those of phrases.
"""

from __future__ import annotations

import functools
import zlib

import numpy as np

#: Longer words are rare; zlib takes them one by one.
SHORT = 64


@functools.cache
def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


def _apply(operator: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map of checksums, given by its values for each of the four bytes."""
    parts = [operator[i][(crc >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


@functools.cache
def _steps(level: int) -> np.ndarray:
    """Maps for 0 to 64 times ``64 ** level`` further bytes."""
    single = np.arange(256, dtype=np.uint32)[None] << (np.arange(4, dtype=np.uint32)[:, None] * np.uint32(8))
    one = _steps(level - 1)[64] if level else _byte_table()[single & np.uint32(255)] ^ (single >> np.uint32(8))
    maps = [single]
    for _ in range(64):
        maps.append(_apply(one, maps[-1]))
    return np.stack(maps)


def join(crc: np.ndarray, after: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of strings with ``crc``, each followed by one of ``length`` bytes with checksum ``after``."""
    crc, at, level = crc.copy(), slice(None), 0
    while len(length):
        maps, digit, some = _steps(level), length & 63, crc[at]
        parts = [maps[digit, i, (some >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4)]
        crc[at] = parts[0] ^ parts[1] ^ parts[2] ^ parts[3]
        more = length >> 6 > 0
        at = np.flatnonzero(more) if level == 0 else at[more]
        length, level = length[more] >> 6, level + 1
    return crc ^ after


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each ``data[start:end]``."""
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    size = ends - starts
    long = np.flatnonzero(size > SHORT)
    alive = np.flatnonzero((size > 0) & (size <= SHORT))
    table = _byte_table()
    for j in range(SHORT):
        if not len(alive):
            break
        some = crc[alive]
        crc[alive] = table[(some ^ data[starts[alive] + j]) & np.uint32(255)] ^ (some >> np.uint32(8))
        alive = alive[size[alive] > j + 1]
    crc = ~crc
    for i in long.tolist():
        crc[i] = zlib.crc32(data[starts[i] : ends[i]])
    return crc
