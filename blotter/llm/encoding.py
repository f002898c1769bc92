"""Token ids of whole texts, found word by word.

A tokenizer that never merges across white space gives a text the ids of its
words, one after another.  Texts repeat their words, so ids are kept per word
and most of a text is a lookup; only new words reach the tokenizer's model.
Texts whose white space could join neighbouring words are encoded whole, so
the ids always equal those of ``Tokenizer.encode``.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

# How byte-level tokenizers cut a text before merging.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Words kept per worker; the store starts anew when it is full.
MAX_WORDS = 800_000


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, spare = [], 256
    for byte in range(256):
        if byte in shown:
            letters.append(chr(byte))
        else:
            letters.append(chr(spare))
            spare += 1
    return letters


class _PartIds(dict):
    """Ids of the parts that the tokenizer merges within: runs of letters, of digits, of signs."""

    def __init__(self, model):
        super().__init__()
        self.tokenize = model.tokenize
        self.letters = dict(enumerate(_byte_letters()))

    def merged(self, part: str) -> bytes:
        # Printable ASCII signs stand for themselves, but for the space.
        coded = part.replace(" ", "Ġ") if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.tokenize(coded)]).tobytes()

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = self.merged(part)
        return ids


class WordIds(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers.

    ``encode`` returns a text's ids in that form.  A word maps to ``None``
    when its ids depend on the white space around it.
    """

    def __init__(self, tokenizer_path: str, max_words: int = MAX_WORDS):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = True
        with open(tokenizer_path, encoding="utf-8") as file:
            config = json.load(file)
        pre = config["pre_tokenizer"]
        self.spaced = pre["type"] == "ByteLevel" and pre["use_regex"]
        self.lead = " " if self.spaced else ""
        self.lower = not self.spaced
        pattern = BYTE_LEVEL_SPLIT if self.spaced else pre["pretokenizers"][0]["pattern"]["Regex"]
        self.cut = regex.compile(pattern).findall
        self.parts = _PartIds(self.tokenizer.model)
        self.line_break = self.whole("\n")
        self.max_words = max_words

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _joined(self, lead: str, word: str) -> bytes:
        """Ids of a word behind ``lead``; Latin-1 letters need no Unicode rule but lower case."""
        if word.isascii() and word.isalpha():
            return self.parts.merged(lead + (word.lower() if self.lower else word))
        if not word.isprintable() or not (word.isascii() or max(word) < "Ā"):
            return self.whole(lead + word)
        if self.lower:
            word = word.lower()
        if word.isalpha():
            return self.parts.merged(lead + word)
        if word[-1] in ",." and word[:-1].isalpha():
            letters = self[word[:-1]] if lead == self.lead else self.parts[lead + word[:-1]]
            return letters + self.parts[word[-1]]
        return b"".join(map(self.parts.__getitem__, self.cut(lead + word)))

    def __missing__(self, word: str) -> bytes | None:
        ids = self[word] = self._after_break(word) if self.spaced else self._joined("", word) if word else b""
        return ids

    def _after_break(self, word: str) -> bytes | None:
        """A word after a space, after a line break, or (marked with NUL) at a text's start."""
        if word[:1] == "\0":
            return None if word[-1].isspace() else self._joined("", word[1:]) if word[1:] else b""
        if not word or word[-1].isspace():
            return None
        if word[0] == "\n":
            return None if word[1].isspace() else self.line_break + self._joined("", word[1:])
        return None if word[0].isspace() else self._joined(" ", word)

    def encode(self, text: str) -> bytes:
        if len(self) > self.max_words:
            self.clear()
            self.parts.clear()
        if not self.spaced:
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if "\0" in text or " \n" in text:
            return self.whole(text)
        words = ("\0" + text.replace("\n", " \n")).split(" ")
        try:
            return b"".join(map(self.__getitem__, words))
        except TypeError:
            return self.whole(text)


@lru_cache(maxsize=2)
def word_ids(tokenizer_path: str) -> WordIds:
    """One store of words per tokenizer and worker process, kept across tasks."""
    return WordIds(tokenizer_path)
