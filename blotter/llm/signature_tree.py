"""Signature trees: pruned search for pairs of sets with a large overlap.

A leaf is one set; a node holds the OR of its leaves' token bitmaps and the
range of their sizes.  Two nodes can hold a linked pair only if their sizes
are close enough and their bitmaps share enough bits, so whole groups of pairs
are ruled out together.
"""

from __future__ import annotations

import numpy as np


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for sorted arrays of distinct values."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


class SignatureTree:
    """A balanced binary tree over sets of 64-bit hashes, in order of size."""

    def __init__(self, sets: list[np.ndarray], words: int):
        """``words``: 64-bit words of a bitmap."""
        sizes = np.array([len(x) for x in sets])
        self.order = np.argsort(sizes, kind="stable")
        self.depth = max(0, int(np.ceil(np.log2(max(1, len(sets))))))
        width = 1 << self.depth
        bits = np.zeros((width, words * 64), bool)
        for place, i in enumerate(self.order):
            bits[place, (sets[i] % np.uint64(words * 64)).astype(np.int64)] = True
        bitmap = np.packbits(bits, axis=1).view(np.uint64)
        low, high = np.full(width, np.iinfo(np.int64).max // 4), np.full(width, -1)
        low[: len(sets)] = high[: len(sets)] = sizes[self.order]
        # Tokens beyond one per bit, which a shared bit may stand for as well.
        extra = np.where(high >= 0, high - bits.sum(axis=1), 0)
        self.levels = [(bitmap, low, high, extra)]
        while len(bitmap) > 1:
            bitmap = bitmap[::2] | bitmap[1::2]
            low, high, extra = np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]), np.maximum(extra[::2], extra[1::2])
            self.levels.append((bitmap, low, high, extra))


def possible_pairs(left: SignatureTree, right: SignatureTree, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets (one of each tree) that their signatures do not rule out; a superset of the linked ones."""
    a, b = np.zeros(1, np.int64), np.zeros(1, np.int64)
    at_a, at_b = left.depth, right.depth
    while True:
        (bits_a, low_a, high_a, extra_a), (bits_b, low_b, high_b, extra_b) = left.levels[at_a], right.levels[at_b]
        near = (low_a[a] * percent <= high_b[b] * 100) & (low_b[b] * percent <= high_a[a] * 100)
        a, b = a[near], b[near]
        most = np.bitwise_count(bits_a[a] & bits_b[b]).sum(axis=1, dtype=np.int64) + np.minimum(extra_a[a], extra_b[b])
        enough = most * (100 + percent) >= percent * (low_a[a] + low_b[b])
        a, b = a[enough], b[enough]
        if not at_a and not at_b:
            return left.order[a], right.order[b]
        if at_a:
            a, b, at_a = np.concatenate([2 * a, 2 * a + 1]), np.concatenate([b, b]), at_a - 1
        if at_b:
            a, b, at_b = np.concatenate([a, a]), np.concatenate([2 * b, 2 * b + 1]), at_b - 1
