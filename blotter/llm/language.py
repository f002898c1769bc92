"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts, grown from its training words.  A
word's code length in a language is exact under the frozen counts: a byte is
coded in the longest context seen, or after escapes in shorter ones (method C:
an escape is as likely as the number of different bytes seen in the context).
Contexts begin at the word's leading space, so a text's code length is the sum
over its words, and the language with the shortest code wins.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import WordTable, kept, sum_rows

ORDER = 4
NO_LANGUAGE = "und"

# Texts that a language is learned from, at most; chosen by a hash of the id.
TRAINING_TEXTS = 4000


def _coded(word: str) -> str:
    """A word's letters in lower case as one character per UTF-8 byte, after a space."""
    letters = word if word.isalpha() else "".join(filter(str.isalpha, word))
    return " " + letters.lower().encode().decode("latin-1") if letters else ""


def _grams(coded: str) -> list[str]:
    """Each byte behind its context of up to ``ORDER`` bytes."""
    return [coded[max(0, i - ORDER) : i + 1] for i in range(1, len(coded))]


class ContextTrees:
    """Code lengths in bits of bytes in context, one per language."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        self.counts = [counts[lang] for lang in sorted(counts)]
        self.totals = []
        for own in self.counts:
            seen, kinds = Counter(), Counter()
            for gram, n in own.items():
                seen[gram[:-1]] += n
                kinds[gram[:-1]] += 1
            self.totals.append({context: (n, kinds[context]) for context, n in seen.items()})

    def code_length(self, lang: int, gram: str) -> float:
        counts, totals, escaped = self.counts[lang], self.totals[lang], 1.0
        for cut in range(len(gram)):
            if (found := totals.get(gram[cut:-1])) is None:
                continue
            seen, kinds = found
            if n := counts.get(gram[cut:]):
                return -np.log2(escaped * n / (seen + kinds))
            escaped *= kinds / (seen + kinds)
        return -np.log2(escaped / 256)

    def code_lengths(self, grams: list[str]) -> np.ndarray:
        return np.array([[self.code_length(lang, gram) for lang in range(len(self.counts))] for gram in grams])


class TextCoder:
    """Sums code lengths over the words of texts."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        self.languages = sorted(counts)
        self.grams = WordTable(len(counts), ContextTrees(counts).code_lengths)
        self.words = WordTable(len(counts) + 1, self._code_words)

    def _code_words(self, words: list[str]) -> np.ndarray:
        """Code length per language, then the number of coded bytes."""
        grams = [_grams(_coded(word)) or [""] for word in words]
        places, sizes = self.grams.look_up_lists(grams)
        bits = sum_rows(self.grams.rows[places], sizes)
        length = np.array([len(own) if own[0] else 0 for own in grams])
        return np.column_stack([np.where(length[:, None] > 0, bits, 0), length])

    def identify(self, texts: list[str]) -> tuple[list[str], list[float]]:
        sums = self.words.sums(texts)
        bits, length = sums[:, :-1], sums[:, -1]
        best = bits.argmin(axis=1)
        chance = 1 / np.exp2(np.minimum(bits.min(axis=1)[:, None] - bits, 0)).sum(axis=1)
        names = [self.languages[i] if n else NO_LANGUAGE for i, n in zip(best, length)]
        return names, np.where(length > 0, chance, 0.0).tolist()


def learn_contexts(docs: DataFrame, lang_col: str, id_col: str, text_col: str, max_texts: int) -> dict[str, dict[str, int]]:
    """Counts of bytes in context by language, from up to about ``max_texts`` texts each."""
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("draw"))
    share = rows.groupBy("lang").agg(F.least(F.lit(1.0), max_texts / F.count(F.lit(1))).alias("share"))
    drawn = rows.join(F.broadcast(share), "lang")  # one row per language
    drawn = drawn.where(F.pmod("draw", F.lit(1_000_003)) < F.col("share") * 1_000_003)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                words.update((lang, word) for word in text.replace("\n", " ").split(" "))
        found: Counter = Counter()
        for (lang, word), n in words.items():
            for gram in _grams(_coded(word)):
                for cut in range(len(gram)):
                    found[lang, gram[cut:]] += n
        if found:
            langs, grams = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(langs), pa.array(grams), pa.array(found.values(), pa.int64())], ["lang", "gram", "n"])

    counted = drawn.select("lang", "text").mapInArrow(count, "lang string, gram string, n long")
    model: dict[str, dict[str, int]] = {}
    for lang, gram, n in counted.groupBy("lang", "gram").agg(F.sum("n")).toLocalIterator():
        model.setdefault(lang, {})[gram] = n
    return model


def identify_language(
    docs: DataFrame,
    training: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_texts: int = TRAINING_TEXTS,
) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    Languages are learned from ``training`` alone.  ``score`` is the chance of
    the language given the code lengths.  A text that is null or has no letter,
    and every text when nothing could be learned, gets ``und`` and score 0.
    Equally short codes go to the language first in the alphabet.
    """
    model = learn_contexts(training, lang_col, id_col, text_col, max_texts)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if not model:
        return rows.select("doc_id", F.lit(NO_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared, key = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = kept(key, lambda: TextCoder(shared.value))
        for batch in batches:
            if batch.num_rows:
                names, scores = coder.identify([text or "" for text in batch["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")
