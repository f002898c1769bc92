"""A compressed set of the byte offsets where a text's units begin.

Offsets are dealt into containers of 65,536 bytes.  A container holds sorted
offsets, a bitmap or runs, whichever is smallest, and the set keeps how many
offsets lie before each container.  The k-th offset is then found by a search
over containers and a small search within one.
"""

from __future__ import annotations

import numpy as np

CONTAINER_BYTES = 1 << 16


class SortedOffsets:
    """Few offsets: each as a 16-bit number."""

    def __init__(self, mask: np.ndarray):
        self.offsets = np.flatnonzero(mask).astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.offsets[k])


class Bitmap:
    """Many scattered offsets: one bit for every byte, and the offsets before each 64 of them."""

    def __init__(self, mask: np.ndarray):
        words = np.zeros(-(-len(mask) // 64) * 8, np.uint8)
        packed = np.packbits(mask)
        words[: len(packed)] = packed
        self.words = words.reshape(-1, 8)
        counts = np.bitwise_count(self.words).sum(axis=1)
        self.before = np.cumsum(counts) - counts

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, side="right")) - 1
        return word * 64 + int(np.flatnonzero(np.unpackbits(self.words[word]))[k - self.before[word]])


class Runs:
    """Offsets that follow one another: where each run starts, and the offsets before it."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        self.starts = starts.astype(np.uint16)
        self.before = np.cumsum(ends - starts) - (ends - starts)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


def container(mask: np.ndarray) -> SortedOffsets | Bitmap | Runs:
    """The smallest container for the places where ``mask`` is true."""
    changes = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    size = {Runs: 2 * len(changes), SortedOffsets: 2 * int(np.count_nonzero(mask)), Bitmap: CONTAINER_BYTES // 8}
    kind = min(size, key=size.__getitem__)
    return Runs(changes[::2], changes[1::2]) if kind is Runs else kind(mask)


class BoundarySet:
    """The offsets at which ``mask``, one flag for each byte of a text, is true."""

    def __init__(self, mask: np.ndarray):
        parts = [mask[i : i + CONTAINER_BYTES] for i in range(0, len(mask), CONTAINER_BYTES)]
        self.containers = [container(part) for part in parts]
        self.totals = np.cumsum([np.count_nonzero(part) for part in parts], dtype=np.int64)

    def __len__(self) -> int:
        return int(self.totals[-1]) if len(self.totals) else 0

    def select(self, k: int) -> int:
        """The k-th smallest offset, counted from 0."""
        at = int(np.searchsorted(self.totals, k, side="right"))
        before = int(self.totals[at - 1]) if at else 0
        return at * CONTAINER_BYTES + self.containers[at].select(k - before)


def character_boundaries(text: np.ndarray) -> BoundarySet:
    """Offsets of a UTF-8 text's code points, and of its end as the last one."""
    mask = np.ones(len(text) + 1, bool)
    np.not_equal(text & 0xC0, 0x80, out=mask[:-1])
    return BoundarySet(mask)
