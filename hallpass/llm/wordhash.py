"""Vectorised hashing of words and word shingles over Arrow text columns.

A word is a run of bytes that are not separators. All words of a slice of rows are hashed
together: with ``S`` the running sum of ``code[byte] * base**position``, the hash of a word
is the difference of ``S`` at its ends, moved back to position 0 by the inverse power.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([32, *range(9, 14)])
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 - 2  # odd, 3 modulo 8
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return series(_BASE), series(_INVERSE)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes of text each; a longer row stands alone."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last
        first = last


def hash_spans(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans of ``text`` from ``starts`` up to ``ends``."""
    up, down = _powers(max(1 << int(len(text)).bit_length(), 1 << 16))
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_CODE[text] * up[:len(text)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def hash_words(data: np.ndarray, bounds: np.ndarray,
               separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the rows, A-Z lower-cased, and each row's number of words."""
    text = data[bounds[0]:bounds[-1]]
    if not len(text):
        return np.zeros(0, np.uint64), np.zeros(len(bounds) - 1, np.int64)
    at = bounds - bounds[0]
    gap = np.zeros(256, bool)
    gap[list(separators)] = True
    inside = np.concatenate([~gap[text], [False]])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[at] |= inside[at]
    starts = np.flatnonzero(begins)
    ends = inside[:-1].copy()  # a word ends before a separator or another word's start
    ends &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(ends) + 1
    return hash_spans(_LOWER[text], starts, ends), np.diff(np.searchsorted(starts, at))


def hash_shingles(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words, and their number by row.

    A row with fewer words has its whole sequence as its one shingle, a row without words none.
    """
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    number = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(number)])
    row = np.repeat(np.arange(len(counts)), number)
    at = np.arange(offsets[-1]) - offsets[row] + first[row]
    left = first[row] + counts[row] - at
    value = np.zeros(len(at), np.uint64)
    for i in range(width):
        part = words[np.minimum(at + i, max(len(words) - 1, 0))] if len(words) else value
        value = np.where(i < left, value * np.uint64(_BASE) + part, value * np.uint64(3) + np.uint64(1))
    return mix(value), number
