"""Vectorised words, hashes and windows over Arrow string columns.

Python tasks of this package get whole texts as Arrow batches. The helpers here read the
UTF-8 buffer of a batch directly with numpy, a few megabytes at a time, so a task's memory
follows the slice and not the batch. A single text longer than a slice is its own slice.

Content hashes are 64-bit polynomial hashes with fixed odd multipliers: equal content has
equal hashes on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that one vectorised step works on.
SLICE_BYTES = 1 << 20
#: Low bits that hold a position while the smallest hash of a window is searched.
POSITION_BITS = 24

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_WORD_BREAKS = bytes([0x20, *range(0x09, 0x0E)])


def byte_table(breaks: bytes = _WORD_BREAKS, lower: bool = False) -> np.ndarray:
    """Map of byte values to the byte kept, with 0x20 for every byte that ends a word."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[ord("A"):ord("Z") + 1] += 32
    table[np.frombuffer(breaks, dtype=np.uint8)] = 0x20
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


_POWERS: dict[int, np.ndarray] = {}


def powers(n: int, base: int = _MULTIPLIER) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), np.uint64(base))
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _POWERS[base] = have
    return have[:n]


@dataclass
class Slice:
    """The texts of some consecutive rows: bytes and, per row, where its text starts."""

    first: int
    data: np.ndarray
    starts: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.starts) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into runs of rows with at most ``limit`` bytes (or one row)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()) if column.type != pa.large_string() else column
    column = column.fill_null("") if column.null_count else column
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        to = min(to, n)
        yield Slice(at, raw[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
        at = to


@dataclass
class Words:
    """Words of a slice in text order. ``bounds[r]:bounds[r + 1]`` are the words of row r."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def words(part: Slice, table: np.ndarray) -> Words:
    """Maximal runs of bytes that ``table`` does not map to 0x20, never across rows."""
    data = table[part.data]
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    np.not_equal(data, 0x20, out=inside[1:-1])
    edge = inside[1:] != inside[:-1]
    begins = inside[1:] & edge
    ends = inside[:-1] & edge
    cuts = part.starts[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = True
    ends[cuts] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    if not len(start):
        return Words(start, end, np.zeros(0, np.uint64), np.zeros(part.rows + 1, np.int64))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(n), out=sums[1:])
    value = (sums[end] - sums[start]) * powers(n + 1, _INVERSE)[start]
    return Words(start, end, mix(value), np.searchsorted(start, part.starts))


class Sequence:
    """Hashes of any run of units (bytes or words) of a slice, from prefix sums."""

    def __init__(self, units: np.ndarray):
        self.n = len(units)
        self.sums = np.zeros(self.n + 1, dtype=np.uint64)
        np.cumsum(units * powers(self.n), out=self.sums[1:])
        self.back = powers(self.n + 1, _INVERSE)

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the units ``start:end``, element by element; unmixed."""
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def grams(self, k: int) -> np.ndarray:
        """Mixed hash of the ``k`` units from each position that has so many after it."""
        if self.n < k:
            return np.zeros(0, np.uint64)
        return mix((self.sums[k:] - self.sums[:-k]) * self.back[:self.n - k + 1])


@lru_cache(maxsize=1)
def byte_units() -> np.ndarray:
    """A fixed random 64-bit value for each byte value."""
    return np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values, by minima from both ends of blocks."""
    n = len(values)
    if n < width:
        return values[:0]
    blocks = -(-n // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def anchors(grams: np.ndarray, bounds: np.ndarray, window: int, k: int) -> np.ndarray:
    """Positions that stand for all windows of ``window`` units, chosen by content.

    Each window picks the leftmost of its ``k``-unit runs with the smallest hash, so equal
    windows pick the same place inside themselves wherever they occur. ``bounds`` are the
    row limits in units; windows that cross one do not count. More runs than positions have
    bits for are searched in pieces, each window in the one piece that holds all its runs.
    """
    span = window - k + 1
    if len(grams) < span:
        return np.zeros(0, np.int64)
    most = 1 << POSITION_BITS
    if span > most:
        raise ValueError(f"windows of {window} units are too long to search")
    low, found = np.uint64(most - 1), []
    for at in range(0, len(grams) - span + 1, most - span + 1):
        piece = grams[at:at + most]
        marked = (piece & ~low) | np.arange(len(piece), dtype=np.uint64)
        found.append((window_minima(marked, span) & low).astype(np.int64) + at)
    least = np.concatenate(found)
    valid = np.zeros(len(least) + 1, dtype=np.int8)
    first, last = bounds[:-1], bounds[1:] - window + 1
    keep = last > first
    np.add.at(valid, first[keep], 1)
    np.add.at(valid, last[keep], -1)
    chosen = least[np.cumsum(valid[:-1]) > 0]
    return chosen[np.r_[True, chosen[1:] != chosen[:-1]]] if len(chosen) else chosen
