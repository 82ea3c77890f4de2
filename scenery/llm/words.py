"""Vectorised word and n-gram hashing over Arrow text columns.

The functions work on many documents at once: the texts of a batch lie behind
each other in one Arrow buffer, so word bounds and hashes of all of them come
from a few NumPy passes. Words are runs of bytes other than space and
``\\x09``-``\\x0D``; these bytes never occur inside a longer UTF-8 character.

Hashes are polynomials modulo 2**64 (Rabin-Karp), so the hash of any stretch is
the difference of two prefix sums times a power of the base's inverse.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled by one NumPy pass; bounds the memory of a task.
CHUNK_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LINE_END = np.arange(256) == 0x0A


class Words(NamedTuple):
    """Words of a run of documents. ``first[i]:first[i + 1]`` are document i's."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that every bit depends on all."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(2)
def _byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with ``lower``, A-Z take those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base; grown as needed, then reused."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = max(n, 1 << 16)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if size <= 4 * CHUNK_BYTES:
            _POWERS[base] = have
    return have[:n]


def _stretch_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of each stretch ``values[start:end]``, wherever it lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(BASE, len(values)), out=sums[1:])
    inverse = _powers(pow(BASE, -1, 1 << 64), len(values) + 1)
    return (sums[end] - sums[start]) * inverse[start]


def chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of about ``limit`` bytes; a longer
    text stands alone. Yields the first row's number and the run; null becomes
    the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    column = column.fill_null("")
    _, offsets = buffer_of(column)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, column.slice(row, stop - row)
        row = stop


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a large_string array without nulls, and the texts' offsets in them."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, raw, data = column.buffers()
    offsets = np.frombuffer(raw, np.int64, len(column) + 1, column.offset * 8)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, between: np.ndarray = SPACE) -> Words:
    """Word bounds of every text of a run of documents; ``between`` marks the
    bytes that separate words (with ``LINE_END``, words are lines)."""
    data, offsets = buffer_of(column)
    inside = ~between[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    start = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def word_hashes(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` treats A-Z as a-z."""
    values = _byte_values(lower)[words.data]
    return mix(_stretch_hash(values, words.start, words.end))


def gram_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words that lie in one document.

    Returns them and the bounds by document: ``bounds[i]:bounds[i + 1]`` are
    document i's, in text order.
    """
    counts = np.maximum(np.diff(first) - size + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    start = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], counts)
    return mix(_stretch_hash(hashes, start, start + size)), bounds
