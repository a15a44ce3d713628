"""Whole batches of texts as flat NumPy arrays.

The texts of an Arrow batch lie end to end in one byte array, so words, lines
and windows of all of them are found and hashed by a few vectorised steps
instead of a Python loop over words.  Batches are cut into slabs first, which
bounds the memory of a task whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLAB_BYTES = 1 << 21
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, np.uint64), np.full(size, BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Hashes:
    """64-bit hashes of any byte ranges of one array, from running sums."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(12, int(len(data)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(LETTERS[data] * up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Hash of every ``length``-byte window, by its start."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n]) if n > 0 else np.zeros(0, np.uint64)


@dataclass
class Slab:
    """Some rows of a batch: ``data`` holds their texts end to end, ``bounds`` where each starts and the last ends."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def per_row(self, marks: np.ndarray) -> np.ndarray:
        """Count the marked bytes of every text."""
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def slabs(texts: pa.Array, limit: int = SLAB_BYTES) -> Iterator[Slab]:
    """Cut a string column into slabs of up to ``limit`` bytes; a longer text has a slab to itself.  Null is empty."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield Slab(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


@dataclass
class Words:
    """Words (runs of bytes other than ASCII white space) of a slab, in order."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    first: np.ndarray  # of each row's words, and the number of all words
    hashes: np.ndarray

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words that lies in one text."""
        count = max(0, len(self.row) - n + 1)
        at = np.flatnonzero(self.row[:count] == self.row[n - 1 : n - 1 + count])
        value = self.hashes[at]
        for k in range(1, n):
            value = mix(value * np.uint64(BASE) + self.hashes[at + k])
        return at, value


def words_of(slab: Slab, fold_case: bool = False) -> Words:
    data = LOWER[slab.data] if fold_case else slab.data
    solid = np.concatenate([[False], ~SPACE[data], [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[slab.bounds] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
    first = np.searchsorted(starts, slab.bounds)
    row = np.repeat(np.arange(slab.rows), np.diff(first))
    return Words(starts, ends, row, first, Hashes(data).of(starts, ends))
