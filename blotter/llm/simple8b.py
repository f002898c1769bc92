"""Simple-8b coding of token ids in 64-bit words.

The top 4 bits of a word select how many ids its other 60 bits hold and how
wide each is.  Ids are coded in blocks of ``BLOCK``; a word never crosses
blocks, and the offset of every block's first word is kept, so any block can
be decoded alone and all words of a kind are decoded together.  A value too
wide for 60 bits follows, as a raw word, an escape word.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128

# Selector 0 is the escape; selectors 1 to 14 hold this many ids of this many bits.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = np.array([64, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])

# For 0 to BLOCK ids left in a block, the selector with the most ids that still fit.
_FITTING = np.array([max((s for s in range(1, 15) if COUNTS[s] <= left), default=0) for left in range(BLOCK + 1)], np.uint8)


def _bit_lengths(ids: np.ndarray) -> np.ndarray:
    """Bits of each id, from a float's exponent; rounding can only add a bit to values over 2**53."""
    return (np.maximum((ids.astype(np.float64).view(np.int64) >> 52) - 1022, 0)).astype(np.uint8)


def _selectors(bits: np.ndarray) -> np.ndarray:
    """The selector with the most ids that a word starting at each id can hold."""
    n, best = len(bits), (bits <= 60).astype(np.uint8)
    widest, span = bits, 1
    for selector in range(2, 15):
        count = int(COUNTS[selector])
        if count > n:
            break
        # Windows of `span` joined to cover `count` ids; count is at most twice the span.
        widest = np.maximum(widest[: n - count + 1], widest[count - span : count - span + n - count + 1])
        span = count
        fits = widest <= WIDTHS[selector]
        if not fits.any():
            continue
        np.copyto(best[: n - count + 1], np.uint8(selector), where=fits)
    return best


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(words, offsets)``: coded words and the first word's place of every block."""
    ids = np.ascontiguousarray(ids, np.uint64)
    n = len(ids)
    blocks = -(-n // BLOCK)
    best = _selectors(_bit_lengths(ids)) if n else np.zeros(0, np.uint8)
    at = np.arange(blocks) * BLOCK
    ends = np.minimum(at + BLOCK, n)
    taken = np.full(n, 255, np.uint8)  # the selector of each id that begins a word
    while len(at):  # one word of every unfinished block at a time
        chosen = np.minimum(best[at], _FITTING[ends - at])
        taken[at] = chosen
        at = at + COUNTS[chosen]
        more = at < ends
        at, ends = at[more], ends[more]
    start = np.flatnonzero(taken < 255)
    chosen = taken[start]
    size = np.where(chosen == 0, 2, 1)
    place = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), np.uint64)
    for selector in range(15):
        own = np.flatnonzero(chosen == selector)
        if not len(own):
            continue
        if selector == 0:
            words[place[own] + 1] = ids[start[own]]
            continue
        word = np.full(len(own), np.uint64(selector) << np.uint64(60))
        for k in range(COUNTS[selector]):
            word |= ids[start[own] + k] << np.uint64(k * WIDTHS[selector])
        words[place[own]] = word
    first = np.searchsorted(start, np.arange(blocks) * BLOCK)
    return words, place[first].astype(np.uint32)


def decode(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``encode`` was given."""
    raw = np.concatenate([[False], words[:-1] == 0]) if len(words) else np.zeros(0, bool)  # words after an escape
    selector = np.where(raw, 0, words >> np.uint64(60)).astype(np.int64)
    counts = np.where(raw, 0, COUNTS[selector])
    start = np.cumsum(counts) - counts
    ids = np.zeros(n, np.uint64)
    for s in range(15):
        own = np.flatnonzero((selector == s) & ~raw)
        if not len(own):
            continue
        if s == 0:
            ids[start[own]] = words[own + 1]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            ids[start[own] + k] = words[own] >> np.uint64(k * WIDTHS[s]) & mask
    return ids


def decode_block(words: np.ndarray, offsets: np.ndarray, n: int, block: int) -> np.ndarray:
    """The ids of one block alone."""
    end = offsets[block + 1] if block + 1 < len(offsets) else len(words)
    return decode(words[offsets[block] : end], offsets[:1] * 0, min(BLOCK, n - block * BLOCK))
