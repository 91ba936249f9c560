"""Sets of word shingles as sorted 64-bit hashes, made for whole Arrow columns at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. A shingle is ``size`` words in
order. A text with fewer words has one shingle, its whole word sequence; a text
without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_RANDOM = np.random.default_rng(20260504)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _byte_codes() -> np.ndarray:
    codes = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    codes[[32, 9, 10, 11, 12, 13]] = 0
    return codes


_CODES = _byte_codes()
_PLACES = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = int(_RANDOM.integers(1 << 40, 1 << 62)) * 2 + 1


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base % (1 << 64), np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_UP = _powers(_BASE, SLICE_BYTES)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), SLICE_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def slices(bounds: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts with at most so many bytes together; a longer text stands alone."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and where each text's words begin."""
    if len(data) > len(_UP):
        up, down = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 1 << 64), len(data))
    else:
        up, down = _UP, _DOWN
    codes = _CODES[data]
    inside = np.zeros(len(data) + 1, np.bool_)
    inside[:-1] = codes != 0
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    cuts = bounds[1:-1]
    starts_here[cuts] = inside[cuts]
    starts = np.flatnonzero(starts_here)
    ends_here = inside[:-1] & (~inside[1:] | starts_here[1:])
    ends = np.flatnonzero(ends_here) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), np.searchsorted(starts, bounds)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Per text its distinct shingles, sorted."""
    data, bounds = text_bytes(column)
    for first, last in slices(bounds):
        begin, end = bounds[first], bounds[last]
        words, at = word_hashes(data[begin:end], bounds[first : last + 1] - begin)
        runs = max(0, len(words) - size + 1)
        total = np.zeros(runs, np.uint64)
        for k in range(size):
            total += words[k : k + runs] * _PLACES[k]
        total = mix(total)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= size:
                own = np.sort(total[a : b - size + 1])
                fresh = np.empty(len(own), np.bool_)
                fresh[0] = True
                np.not_equal(own[1:], own[:-1], out=fresh[1:])
                yield own[fresh]
            elif b > a:
                yield mix((words[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)
