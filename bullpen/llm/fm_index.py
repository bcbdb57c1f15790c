"""A full-text index on a sequence of word numbers: search backwards, locate by samples.

The index is the Burrows-Wheeler transform of the sequence in a wavelet matrix, whose
levels each hold one bit of every symbol.  Counting a symbol up to a place takes one
step per level, so finding all occurrences of a phrase takes time in proportion to the
phrase and not to the text.  All phrases are searched at once.
"""

from __future__ import annotations

import numpy as np


class _Bits:
    """A bit vector that counts its ones up to any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(-len(bits) % 64 + 64, bool)), bitorder="little")
        self.words = packed.view(np.uint64)
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones
        self.zeros = len(bits) - int(ones.sum())

    def ones(self, end: np.ndarray) -> np.ndarray:
        word, rest = end >> 6, (end & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << rest) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)

    def get(self, place: np.ndarray) -> np.ndarray:
        return (self.words[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1)


class WaveletMatrix:
    """Symbols below ``2**levels`` with rank and access."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels = []
        for level in range(levels - 1, -1, -1):
            bits = (symbols >> level & 1).astype(bool)
            self.levels.append((level, _Bits(bits)))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        start = np.zeros_like(end)
        for level, bits in self.levels:
            one = (symbol >> level & 1).astype(bool)
            ones_start, ones_end = bits.ones(start), bits.ones(end)
            start = np.where(one, bits.zeros + ones_start, start - ones_start)
            end = np.where(one, bits.zeros + ones_end, end - ones_end)
        return end - start

    def access(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each place, and how often it occurs before."""
        symbol, start = np.zeros_like(place), np.zeros_like(place)
        for level, bits in self.levels:
            one = bits.get(place).astype(bool)
            ones_place, ones_start = bits.ones(place), bits.ones(start)
            symbol |= one.astype(np.int64) << level
            place = np.where(one, bits.zeros + ones_place, place - ones_place)
            start = np.where(one, bits.zeros + ones_start, start - ones_start)
        return symbol, place - start


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the sorted length.

    Symbol 0 parts runs: a later 0 counts as larger, so no comparison goes past one.
    """
    n = len(text)
    parts = text == 0
    rank = np.where(parts, np.cumsum(parts) - 1, text + int(parts.sum()))
    length = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - length)] = rank[length:] + 1
        keys = rank * (int(rank.max()) + 2) + after
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        new = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        length *= 2


class FMIndex:
    """Occurrences of phrases in runs of positive word numbers; 0 parts the runs and begins the text."""

    def __init__(self, text: np.ndarray, symbols: int, sample: int = 8):
        if not len(text) or text[0] != 0:
            raise ValueError("the text must begin with 0")
        order = sort_suffixes(text)
        self.matrix = WaveletMatrix(text[order - 1], max(1, int(symbols).bit_length()))
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=symbols + 1)))
        # Every sample-th place is kept, and each start of a run, where walking back would leave it.
        kept = (order % sample == 0) | (text[order - 1] == 0)
        self.sampled = _Bits(kept)
        self.places = order[kept]
        self.size = len(text)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase; a row per phrase, all of one length."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for symbol in phrases.T[::-1]:
            low = self.first[symbol] + self.matrix.rank(symbol, low)
            high = self.first[symbol] + self.matrix.rank(symbol, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Place in the text of each suffix, walking back to the nearest sample."""
        rows, found = rows.copy(), np.zeros(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            here = rows[open_]
            done = self.sampled.get(here).astype(bool)
            found[open_[done]] = self.places[self.sampled.ones(here[done])] + steps
            open_, here = open_[~done], here[~done]
            symbol, before = self.matrix.access(here)
            rows[open_] = self.first[symbol] + before
            steps += 1
        return found
