"""Pairs of array positions, listed a chunk at a time so that memory stays bounded."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Pairs compared at a time.
CHUNK = 1 << 16


def listed_pairs(who: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each of ``who`` with every number from its ``first`` up to its ``last``, a chunk at a time."""
    some = last > first
    who, first, sizes = who[some], first[some], (last - first)[some]
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(who)]):
        n = sizes[start:end]
        yield np.repeat(who[start:end], n), np.arange(n.sum()) + np.repeat(first[start:end] - np.cumsum(n) + n, n)
