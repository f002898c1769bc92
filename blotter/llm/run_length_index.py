"""A run-compressed Burrows-Wheeler index that finds long repeats.

In a repetitive text most suffixes match their neighbour in suffix order just
as the suffix one byte earlier did, one byte shorter.  Only where a run of the
Burrows-Wheeler transform begins can a match grow.  So match lengths are
worked out at those sampled places alone and streamed along the text from
there.
"""

from __future__ import annotations

import numpy as np


def _words(data: np.ndarray, size: int) -> np.ndarray:
    """The 8 bytes from each place on, as a number in the order of the bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = padded[:size]
    for k in range(1, 8):
        words = words << np.uint64(8) | padded[k : size + k]
    return words


def _suffix_order(words: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the sorted length; each round sorts only those still equal to another."""
    n, length = len(words), 8
    order = np.argsort(words)
    key = words[order]
    rank = np.empty(n, np.int64)
    tied = np.arange(n)  # places in ``order`` whose suffixes are not told apart yet
    while True:
        # A suffix's rank is the first place of those equal to it.
        first = np.concatenate([[True], key[1:] != key[:-1]])
        starts = tied[np.flatnonzero(first)]
        group = np.cumsum(first) - 1
        rank[order[tied]] = starts[group]
        open_places = np.bincount(group)[group] > 1
        tied, group = tied[open_places], group[open_places]
        if not len(tied):
            return order
        suffixes = order[tied]
        later = suffixes + length
        key = np.where(later < n, rank[np.minimum(later, n - 1)] + 1, 0) + group * (n + 1)
        again = np.argsort(key)
        order[tied], key = suffixes[again], key[again]
        length *= 2


def repeated_starts(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place on also start at another place.

    ``data`` are the bytes of all strings, each closed by a byte that none of
    them holds; ``ends`` gives for each byte the place of its closing byte,
    which no match crosses.
    """
    n = len(data)
    words = _words(data, n)
    order = _suffix_order(words)
    before = data[order - 1].astype(np.int16)  # the transform; the first byte has none before it
    before[order == 0] = -1
    starts = np.concatenate([[True], before[1:] != before[:-1]])
    starts |= ends[order - 1] == order - 1  # matches do not stream across strings
    starts[0] = False
    heads = np.flatnonzero(starts)

    # Matches of the sampled suffixes with the ones before them, 8 bytes at a time.
    a, b = order[heads], order[heads - 1]
    match = np.zeros(len(heads), np.int64)
    live = np.arange(len(heads))
    while len(live):
        x, y = a[live] + match[live], b[live] + match[live]
        inside = (x < n) & (y < n)
        differ = np.ones(len(live), np.uint64)
        differ[inside] = words[x[inside]] ^ words[y[inside]]
        same = inside & (differ == 0)
        part = differ[~same]
        # Equal leading bytes of the first unequal word.
        equal = sum((part >> np.uint64(64 - 8 * k) == 0).astype(np.int64) for k in range(1, 8))
        match[live[~same]] += np.where(inside[~same], equal, 0)
        match[live[same]] += 8
        live = live[same]
        live = live[a[live] + match[live] < ends[a[live]]]

    reach = np.zeros(n, np.int64)
    reach[a] = np.minimum(a + match, ends[a])
    reach = np.minimum(np.maximum.accumulate(reach), ends)
    place = np.arange(n)
    long = reach - place >= length
    found = long.copy()
    rank = np.empty(n, np.int64)
    rank[order] = place
    partner = order[np.maximum(rank[long] - 1, 0)]
    found[partner[ends[partner] - partner >= length]] = True
    return found
