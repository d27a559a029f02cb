"""A compressed full-text index over word numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the next ``depth`` symbols or more, by doubling the sorted length."""
    n = len(symbols)
    rank, length = symbols.astype(np.int64), 1
    while True:
        following = np.zeros(n, np.int64)
        following[:n - length] = rank[length:] + 1
        key = rank * (n + 2) + following
        order = np.argsort(key, kind="stable")
        if length * 2 >= depth:
            return order
        moved = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[0, moved[1:] != moved[:-1]])
        length *= 2


class WaveletMatrix:
    """Counts of a symbol before a place, from one packed bit vector per binary digit."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        self.n = len(symbols)
        places = np.zeros(size, np.int64)
        every = np.arange(size)
        for shift in reversed(range(max(1, int(size - 1).bit_length()))):
            bits = (symbols >> shift & 1).astype(bool)
            padded = np.zeros((self.n // 64 + 1) * 64, bool)
            padded[:self.n] = bits
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)]
            zeros = self.n - int(before[-1])
            self.levels.append((shift, packed, before, zeros))
            places = self._down(self.levels[-1], every, places)
            symbols = np.r_[symbols[~bits], symbols[bits]]
        self.begins = places

    @staticmethod
    def _down(level, symbol, place):
        shift, packed, before, zeros = level
        word, bit = place >> 6, (place & 63).astype(np.uint64)
        ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))
        return np.where(symbol >> shift & 1, zeros + ones, place - ones)

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        begin = self.begins[symbol]
        for level in self.levels:
            place = self._down(level, symbol, place)
        return place - begin


class FmIndex:
    """Texts of word hashes, each owned by a document number.

    Words that occur once in the whole index cannot be part of a repeat and become breaks.
    """

    def __init__(self, units: np.ndarray, bounds: np.ndarray, document: np.ndarray, depth: int):
        _, number, count = np.unique(units, return_inverse=True, return_counts=True)
        number = np.where(count > 1, np.cumsum(count > 1), 0)[number]
        owner = np.repeat(np.arange(len(document)), np.diff(bounds))
        #: A break (0) stands before each text, so that no match crosses two.
        self.at = np.arange(len(units)) + owner + 1
        self.symbols = np.zeros(len(units) + len(document) + 1, np.int64)
        self.symbols[self.at] = number
        self.starts = bounds[:-1] + np.arange(len(document)) + 1
        order = suffix_order(self.symbols, depth)
        size = int(self.symbols.max()) + 1
        self.smaller = np.r_[0, np.cumsum(np.bincount(self.symbols, minlength=size))]
        self.wavelet = WaveletMatrix(self.symbols[order - 1], size)
        documents = np.full(len(self.symbols), np.iinfo(np.int32).max, np.int32)
        documents[self.at] = document[owner]
        least, self.least = documents[order], []
        while True:
            self.least.append(least)
            step = 1 << len(self.least) - 1
            if len(least) <= step:
                break
            least = np.minimum(least[:-step], least[step:])

    def earliest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest document among the suffixes ``low:high`` (not empty)."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int32)
        for k in np.unique(level):
            some = level == k
            out[some] = np.minimum(self.least[k][low[some]], self.least[k][high[some] - (1 << k)])
        return out

    def last_match(self, texts: np.ndarray, lengths: np.ndarray, document: np.ndarray, size: int) -> np.ndarray:
        """End of the last ``size`` words of each text that a smaller document holds too, or -1.

        Each text is matched backwards from its end for as long as such a document remains;
        when none does, the search starts again one word earlier, or before a break.
        """
        found = np.full(len(texts), -1)
        open_, end = np.arange(len(texts)), lengths.astype(np.int64).copy()
        matched = np.zeros(len(texts), np.int64)
        low, high = np.zeros(len(texts), np.int64), np.full(len(texts), len(self.symbols))
        while True:
            live = end >= size
            open_, end, matched, low, high = (x[live] for x in (open_, end, matched, low, high))
            if not len(open_):
                return found
            place = end - matched - 1
            symbol = self.symbols[self.starts[texts[open_]] + place]
            ranks = self.wavelet.rank(np.r_[symbol, symbol], np.r_[low, high]) + np.tile(self.smaller[symbol], 2)
            low, high = ranks[:len(symbol)], ranks[len(symbol):]
            good = (symbol > 0) & (low < high)
            good[good] = self.earliest(low[good], high[good]) < document[open_[good]]
            matched = np.where(good, matched + 1, 0)
            done = matched == size
            found[open_[done]] = end[done]
            end = np.where(good, end, np.where(symbol > 0, end - 1, place))
            end[done] = -1
            low, high = np.where(good, low, 0), np.where(good, high, len(self.symbols))
