"""Finds all pairs of similar sets with a tree of bit signatures.

Every set has a bitmap in which each element sets one bit.  A node of the tree holds
the OR of its sets' bitmaps, the range of their sizes, and by how much a set can have
more elements than bits.  Two nodes are descended together, and left as soon as their
bitmaps show that no pair below them can share enough elements.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

FANOUT = 4


@dataclass(frozen=True)
class Level:
    """Nodes of one height; the lowest level has a node per set."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    excess: np.ndarray
    first_group: np.ndarray
    last_group: np.ndarray


class SignatureTree:
    """Sets of 64-bit elements, ordered by group and size, under levels of OR-combined bitmaps."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray, groups: np.ndarray, bits: int = 4096):
        self.sizes, self.groups = sizes, groups
        self.ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        # Elements are numbered so that a plain table can mark those of a set.
        self.distinct, self.numbers = np.unique(elements, return_inverse=True)
        bit = (elements % np.uint64(bits)).astype(np.int64)
        plain = np.zeros((len(sizes), bits), bool)
        plain[owner, bit] = True
        excess = sizes - plain.sum(axis=1)
        level = Level(np.packbits(plain, axis=1).view(np.uint64), sizes, sizes, excess, groups, groups)
        self.levels = [level]
        while len(level.smallest) > FANOUT:
            starts = np.arange(0, len(level.smallest), FANOUT)
            level = Level(
                np.bitwise_or.reduceat(level.bitmaps, starts), np.minimum.reduceat(level.smallest, starts),
                np.maximum.reduceat(level.largest, starts), np.maximum.reduceat(level.excess, starts),
                level.first_group[starts], np.maximum.reduceat(level.last_group, starts))
            self.levels.append(level)

    def _possible(self, height: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether any set below node a and any below node b can have the similarity."""
        level = self.levels[height]
        small, large = level.smallest, level.largest
        keep = (level.first_group[a] <= level.last_group[b]) & (level.first_group[b] <= level.last_group[a])
        keep &= (100 * large[a] >= percent * small[b]) & (100 * large[b] >= percent * small[a])
        at = np.flatnonzero(keep)
        shared = np.bitwise_count(level.bitmaps[a[at]] & level.bitmaps[b[at]]).sum(axis=1, dtype=np.int64)
        shared += np.minimum(level.excess[a[at]], level.excess[b[at]])
        keep[at] = shared * (100 + percent) >= percent * (small[a[at]] + small[b[at]])
        return keep

    def candidates(self, percent: int, most: int = 1 << 15) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets ``a < b`` that the signatures cannot rule out, in portions."""
        top = len(self.levels) - 1
        a, b = np.triu_indices(len(self.levels[top].smallest))
        waiting = [(top, a, b)]
        while waiting:
            height, a, b = waiting.pop()
            if len(a) > most:
                half = len(a) // 2
                waiting += [(height, a[half:], b[half:]), (height, a[:half], b[:half])]
                continue
            keep = self._possible(height, a, b, percent)
            a, b = a[keep], b[keep]
            if height == 0:
                keep = (a < b) & (self.groups[a] == self.groups[b])
                yield a[keep], b[keep]
                continue
            step = np.arange(FANOUT)
            a, b = np.broadcast_arrays(a[:, None, None] * FANOUT + step[:, None], b[:, None, None] * FANOUT + step)
            a, b = a.ravel(), b.ravel()
            keep = (a <= b) & (b < len(self.levels[height - 1].smallest))
            if keep.any():
                waiting.append((height - 1, a[keep], b[keep]))

    def similar_pairs(self, percent: int) -> Iterator[tuple[int, np.ndarray]]:
        """For a set, later sets with ``100 * shared >= percent * united`` elements; exact."""
        marked = np.zeros(len(self.distinct), bool)
        for a, b in self.candidates(percent):
            if not len(a):
                continue
            order = np.argsort(a, kind="stable")
            a, b = a[order], b[order]
            starts = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
            for start, end in zip(starts, [*starts[1:], len(a)], strict=True):
                one, others = int(a[start]), b[start:end]
                own = self.numbers[self.ends[one] - self.sizes[one]:self.ends[one]]
                marked[own] = True
                sizes = self.sizes[others]
                firsts = np.cumsum(sizes) - sizes
                places = np.arange(sizes.sum()) + np.repeat(self.ends[others] - sizes - firsts, sizes)
                shared = np.add.reduceat(marked[self.numbers[places]].astype(np.int64), firsts)
                marked[own] = False
                linked = 100 * shared >= percent * (len(own) + sizes - shared)
                if linked.any():
                    yield one, others[linked]
