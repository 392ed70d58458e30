"""A compressed full-text index over word numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

from marketlens.llm.suffixes import sort_suffixes

_U = np.uint64


class _Bits:
    """A bit vector of 64-bit words with a running count for each word."""

    def __init__(self, bits: np.ndarray):
        words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        self._words = words
        counts = np.bitwise_count(words).astype(np.int32)
        self._before = (np.cumsum(counts) - counts).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        """How many bits are set before each position."""
        word = at >> 6
        inside = self._words[word] & ((_U(1) << (at & 63).astype(_U)) - _U(1))
        return self._before[word] + np.bitwise_count(inside)


class FMIndex:
    """Backward search over the Burrows-Wheeler transform, held as a wavelet tree.

    The tree is laid out level by level: each level has one bit of every
    symbol, with the symbols that have a 0 there moved before the others.
    """

    def __init__(self, text: np.ndarray):
        """``text``: numbers from 1 on. A closing 0 is added."""
        text = np.append(text, 0)
        n = len(text)
        rank, _ = sort_suffixes(text, np.full(n, n))
        self.suffixes = np.empty(n, np.int64)
        self.suffixes[rank] = np.arange(n)
        symbols = text[self.suffixes - 1]
        size = int(text.max()) + 1
        counts = np.bincount(text, minlength=size)
        self._first = np.cumsum(counts) - counts
        self._levels: list[tuple[int, _Bits, int]] = []
        start = np.zeros(size, np.int64)
        every = np.arange(size)
        for shift in range(max(1, (size - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            level = _Bits(bits), int(n - bits.sum())
            self._levels.append((shift, *level))
            start = self._down(start, every >> shift & 1, *level)
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self._start = start

    @staticmethod
    def _down(at: np.ndarray, bit: np.ndarray, bits: _Bits, zeros: int) -> np.ndarray:
        ones = bits.ones(at)
        return np.where(bit == 1, zeros + ones, at - ones)

    def _before(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before a position of the transform."""
        for shift, bits, zeros in self._levels:
            at = self._down(at, symbol >> shift & 1, bits, zeros)
        return at - self._start[symbol]

    def search(self, patterns: np.ndarray, repeated_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The range of ``suffixes`` that begin with each row of ``patterns``, read from its last symbol to its first.

        With ``repeated_only``, a pattern is given up (0, 0) as soon as no more than one place is left for it.
        """
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.suffixes))
        rows = np.arange(len(patterns))
        for k in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[rows, k]
            both = self._before(np.concatenate([symbol, symbol]), np.concatenate([low[rows], high[rows]]))
            first = self._first[symbol]
            low[rows], high[rows] = first + both[: len(rows)], first + both[len(rows) :]
            if repeated_only:
                single = high[rows] - low[rows] < 2
                low[rows[single]] = high[rows[single]] = 0
                rows = rows[~single]
        return low, high
