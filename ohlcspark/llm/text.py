"""Whole columns of text as byte arrays, so that numpy works on many documents at once.

Texts are UTF-8 bytes; a null text counts as empty. Words are runs of bytes other than space and
the control characters 0x09 to 0x0D. Hashes are 64 bits wide and depend on content alone, so equal
words, lines and shingles get equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * _U64(2) + _U64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = (h ^ (h >> _U64(33))) * _U64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> _U64(33))) * _U64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse
    if len(_powers) < n:
        steps = np.full(n, _BASE, np.uint64)
        back = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverse = np.cumprod(steps), np.cumprod(back)
    return _powers, _inverse


class Texts:
    """Some documents side by side: ``data`` holds their bytes, ``offsets`` where each begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum of per-byte values over each document."""
        sums = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of each run of marked bytes; runs end with their document."""
        n = len(inside)
        cut = np.zeros(n + 1, bool)
        cut[self.offsets] = True
        first, last = inside.copy(), inside.copy()
        if n:
            first[1:] &= ~inside[:-1] | cut[1:n]
            last[:-1] &= ~inside[1:] | cut[1:n]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of each word."""
        return self.runs(~_SPACE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte range."""
        power, inverse = _power_tables(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * power[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a text column into runs of rows of about ``size`` bytes: (first row, end row, texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, where, body = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, end, Texts(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
        first = end


def shingles(words: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every run of ``width`` words; a shorter document is one shingle."""
    n = len(words)
    if not n:
        return words, owner
    heads = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    short = heads[np.diff(np.r_[heads, n]) < width]
    full = np.flatnonzero(owner[: n - width + 1] == owner[width - 1 :]) if n >= width else heads[:0]
    at = np.sort(np.r_[full, short])
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        there = np.minimum(at + k, n - 1)
        part = words[there] * _U64(2 * k + 3)
        part[owner[there] != owner[at]] = 0
        if k:
            part[at + k >= n] = 0
        total = mix(total + part)
    return total, owner[at]
