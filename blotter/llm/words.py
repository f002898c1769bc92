"""Per-word results shared by the texts of a worker.

Texts repeat their words, so anything that depends on a word alone is worked
out once per word and looked up from then on.  New words are filled in
together, batch by batch, so that the filling function can share work between
them.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np

# Words kept per worker; the table starts anew when it is full.
MAX_WORDS = 500_000

# Characters of text whose words are summed at a time.
CHUNK_CHARS = 1 << 21


class _Places(dict):
    """Numbers words in the order they are first seen."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        self.new.append(word)
        return place


class WordTable:
    """A row of numbers for every word, made by ``fill(words) -> array`` when first needed."""

    def __init__(self, width: int, fill: Callable[[list[str]], np.ndarray], max_words: int = MAX_WORDS):
        self.fill, self.max_words = fill, max_words
        self.rows = np.zeros((1024, width))
        self.places = _Places()

    def sums(self, texts: Sequence[str]) -> np.ndarray:
        """Each text's sum over its words of their rows; words lie between spaces or line breaks."""
        found, start, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= CHUNK_CHARS or end == len(texts):
                places, sizes = self.look_up(texts[start:end])
                found.append(sum_rows(self.rows[places], sizes))
                start, size = end, 0
        return np.concatenate(found) if found else np.zeros((0, self.rows.shape[1]))

    def look_up(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``rows`` of all words of all texts, and the number of words of each text."""
        return self.look_up_lists(text.replace("\n", " ").split(" ") for text in texts)

    def look_up_lists(self, lists: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts that are lists of words already."""
        if len(self.places) > self.max_words:
            self.places = _Places()
        number, found, sizes = self.places.__getitem__, array("q"), []
        for words in lists:
            found.extend(map(number, words))
            sizes.append(len(words))
        new, self.places.new = self.places.new, []
        if new:
            total = len(self.places)
            if total > len(self.rows):
                self.rows = np.concatenate([self.rows, np.zeros((total, self.rows.shape[1]))])
            self.rows[total - len(new) : total] = self.fill(new)
        return np.frombuffer(found, np.int64), np.array(sizes, np.int64)


def sum_rows(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over consecutive stretches of ``sizes`` rows, none of them empty."""
    if not len(sizes):
        return np.zeros((0, rows.shape[1]))
    return np.add.reduceat(rows, np.cumsum(sizes) - sizes, axis=0)


_KEPT: dict = {}


def kept(key, make: Callable[[], object]):
    """The object that ``make`` built for ``key``, kept for the worker's next tasks.

    Only the latest object stays, so memory is that of one model.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]
