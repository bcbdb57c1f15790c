"""Hashes of all words of a text at once, on its UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240101)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Bytes of words that white space parts, and of words of letters, digits and all beyond ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) <= n:
        for i, factor in enumerate((_BASE, _INVERSE)):
            full = np.full(max(1 << 17, 2 * n), factor, np.uint64)
            full[0] = 1
            _powers[i] = np.cumprod(full)
    return _powers[0], _powers[1]


def word_hashes(text: bytes, in_word: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hash, first byte and end of each word, a word being a run of bytes marked ``in_word``.

    A word's hash is that of its lower-case form (A-Z only), wherever it stands.
    """
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = in_word[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    # With the sum of byte values times growing powers up to each place, a word's own sum is a
    # difference of two, and the inverse power of its start makes it the same at any place.
    powers, inverses = _powers_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[LOWER[data] if lower else data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), starts, ends


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Distinct hashes, sorted, of all runs of ``length`` words; of the whole sequence if it is shorter."""
    n = min(length, len(words))
    if not n:
        return words
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = total * _BASE + words[i:len(words) - n + 1 + i]
    return np.unique(mix(total))
