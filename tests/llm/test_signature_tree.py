"""The tree finds the same pairs as comparing all sets, also with few bits and across blocks."""

import numpy as np

from bullpen.llm.signature_tree import SignatureTree


def test_pairs_equal_brute_force():
    pick = np.random.default_rng(5)
    sets = []
    for size in (1, 3, 20, 200, 900):
        base = pick.integers(0, 1 << 60, size, dtype=np.uint64)
        for changed in (0, size // 10, size // 7, size // 4):
            sets.append(np.unique(np.append(base[changed:], pick.integers(0, 1 << 60, changed, dtype=np.uint64))))
    sizes = np.array([len(s) for s in sets])
    for bits in (64, 4096):
        tree = SignatureTree(np.concatenate(sets), sizes, np.zeros(len(sets), np.int64), bits)
        found = {(a, b) for a, others in tree.similar_pairs(75) for b in others.tolist()}
        expected = {
            (a, b) for b in range(len(sets)) for a in range(b)
            if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))}
        assert found == expected and expected
