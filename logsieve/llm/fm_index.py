"""A full-text index over sequences of numbers (FM-index), searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class RankedBits:
    """A bit vector in 64-bit words, with the ones before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Ones among the first ``end`` bits."""
        word = end >> 6
        mask = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletTree:
    """Counts of any symbol in any prefix, one bit vector for each bit of a symbol.

    Each level holds its nodes side by side: all zeros of the level above, then all ones.
    """

    def __init__(self, symbols: np.ndarray, kinds: int):
        self.levels: list[tuple[int, RankedBits, int]] = []
        for bit in range(max(1, int(kinds - 1).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit) & 1
            self.levels.append((bit, RankedBits(ones), int(len(symbols) - ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        self.start = self._leaf(np.arange(kinds), np.zeros(kinds, np.int64))

    def _leaf(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        for bit, bits, zeros in self.levels:
            ones = bits.ones(end)
            end = np.where((symbol >> bit) & 1, zeros + ones, end - ones)
        return end

    def count(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol is among the first ``end`` ones."""
        return self._leaf(symbol, end) - self.start[symbol]


class FMIndex:
    """Finds where patterns of up to ``longest`` symbols stand in ``text``.

    Symbols are below ``kinds``. The text ends with a 0, and patterns hold none.
    """

    def __init__(self, text: np.ndarray, kinds: int, longest: int):
        rank, n = text.astype(np.int64), len(text)
        order, length = np.argsort(rank, kind="stable"), 1
        while length <= longest:
            # Sorted by ``length`` symbols so far; a pair of ranks sorts by twice as many.
            ahead = np.zeros(n, np.int64)
            ahead[: max(0, n - length)] = rank[length:] + 1
            pair = rank * (int(rank.max()) + 2) + ahead
            order = np.argsort(pair, kind="stable")
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
            length *= 2
        self.order = order
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=kinds))])
        self.tree = WaveletTree(text[order - 1], kinds)

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put a symbol before each pattern: from its interval of places to the longer pattern's."""
        return self.before[symbol] + self.tree.count(symbol, low), self.before[symbol] + self.tree.count(symbol, high)
