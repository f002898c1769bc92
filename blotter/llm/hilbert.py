"""Hilbert curve keys of points in a few dimensions."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of ``points``, integers under ``2**bits``.

    Skilling's transform: undo the curve's turns from the highest bit down,
    take the Gray code across the dimensions, then interleave their bits.
    ``bits`` times the number of dimensions may be at most 63.
    """
    axes = [column.astype(np.int64) for column in points.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for k, axis in enumerate(axes):
            turned = axis >> bit & 1 == 1
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(turned, low, swap)
            if k:
                axes[k] = axis ^ swap
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    flips = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    keys = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis ^ flips) >> bit & 1
    return keys
