"""Toxicity scores of texts whose insults may be disguised.

Disguise is treated as a noisy channel: letters turned into look-alike digits
and signs, drawn out by repetition, or set apart.  A disguised word becomes a
lattice of the letters that each character may stand for, and the Viterbi path
under a character trigram model of the whole corpus restores it.  Restored
words are scored with a lexicon of word beginnings learned from labelled texts.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import WordTable, kept

# The letters that a digit or sign may stand for inside a word.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}

# Costs in nats of the channel's changes: a look-alike, and a sign put between letters.
SWAPPED, INSERTED = 0.5, 0.5

# Labelled texts of each class that the lexicon is learned from, at most; chosen by a hash of the id.
TRAINING_TEXTS = 3000

# Shortest and longest beginning of a word that can enter the lexicon; shorter words enter whole.
SHORTEST, LONGEST, SHORTEST_WORD = 4, 10, 3

# Toxic texts that a beginning must explain to enter the lexicon, and its least precision there.
LEAST_TEXTS, LEAST_PRECISION = 3, 0.99

# A precise beginning in this many toxic texts, and this share of them, enters whatever else explains them.
COMMON_TEXTS, COMMON_SHARE = 10, 0.05

_DRAWN_OUT = re.compile(r"(.)\1\1")
_DOUBLED = re.compile(r"(.)\1")
_GAPS = re.compile(r"[^\w@$|(+*!]+")
_EDGES = re.compile(r"^[^\w@$|(+*!]*|[\W_]*$")
_SYMBOLS = 32

# Bytes whose character counts are taken at a time.
CHUNK_BYTES = 1 << 19


def _symbols() -> np.ndarray:
    """Number of each byte in the character model: letters 1 to 26, other alphabets 27, the rest 0."""
    table = np.zeros(256, np.int64)
    table[128:] = 27
    for i in range(26):
        table[ord("a") + i] = table[ord("A") + i] = i + 1
    return table


_SYMBOL_OF = _symbols()


def _symbol(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter.isalpha() else 0


def character_model(texts: DataFrame) -> np.ndarray:
    """Cost in nats of each character after the two before it, from all texts of the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS**3, np.int64)
        for batch in batches:
            data = np.frombuffer(batch["text"].buffers()[2] or b"", np.uint8)
            for start in range(0, len(data) - 2, CHUNK_BYTES):
                codes = _SYMBOL_OF[data[start : start + CHUNK_BYTES + 2]]
                total += np.bincount(codes[:-2] * _SYMBOLS**2 + codes[1:-1] * _SYMBOLS + codes[2:], minlength=_SYMBOLS**3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["code", "n"])

    counts = np.full(_SYMBOLS**3, 0.1)
    for code, n in texts.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n")).collect():
        counts[code] += n
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


class Restorer:
    """Restores disguised words with a character model."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs.tolist()

    def restore(self, word: str) -> str:
        """The word's likeliest letters; a word of plain letters is its own only path."""
        core = word if word.isalpha() else _EDGES.sub("", word)
        if core.isalpha():
            return self.decode(core) if _DRAWN_OUT.search(core) else core.lower()
        return self.decode(core) if any(map(str.isalpha, core)) else ""

    def readings(self, word: str) -> list[str]:
        """The restored word, the words that signs inside it may set apart, and all of them without doubled letters."""
        found = [self.restore(word)]
        if not word.isalpha():
            parts = _GAPS.split(word)
            if len(parts) > 1:
                found += [self.restore(part) for part in parts if len(part) >= SHORTEST_WORD]
        return found + [_DOUBLED.sub(r"\1", own) for own in found if _DOUBLED.search(own)]

    def decode(self, word: str, gap: str = "") -> str:
        """Viterbi path through the lattice of ``word``; ``gap`` characters may also end a word."""
        word = word.lower()
        paths = {(0, 0): (0.0, "")}
        for i, char in enumerate(word):
            drawn_out = char == word[i - 1 : i] and (char == word[i + 1 : i + 2] or char == word[max(0, i - 2) : max(0, i - 1)])
            if char.isalpha():
                options = [(char, 0.0)]
            else:
                options = [(letter, SWAPPED) for letter in LOOK_ALIKES.get(char, "")]
                if not char.isdigit():
                    options.append(("", 0.0 if char == gap else INSERTED))
                if char == gap:
                    options.append((" ", 0.0))
            if drawn_out:
                options.append(("", 0.0))
            found: dict = {}
            for (a, b), (cost, text) in paths.items():
                for letter, extra in options:
                    if letter:
                        c = _symbol(letter)
                        state, total = (b, c), cost + extra + self.costs[a][b][c]
                    else:
                        state, total = (a, b), cost + extra
                    if state not in found or total < found[state][0]:
                        found[state] = total, text + letter
            if not found:  # a digit without a look-alike breaks the word
                found = {(0, 0): min(paths.values())}
            paths = found
        return min((cost + self.costs[a][b][0], text) for (a, b), (cost, text) in paths.items())[1]

    def spaced_words(self, text: str) -> list[str]:
        """Words restored from runs of three or more single characters, such as ``b a d``."""
        found, run = [], []
        for word in [*text.replace("\n", " ").split(" "), "  "]:
            if len(word) == 1:
                run.append(word)
                continue
            if len(run) > 2 and any(map(str.isalpha, run)):
                found += self.decode(" ".join(run), " ").split()
            run = []
        return found

    def words(self, text: str) -> set[str]:
        return {own for word in set(text.replace("\n", " ").split(" ")) for own in self.readings(word)} | {*self.spaced_words(text)}


def _beginnings(word: str) -> Iterable[str]:
    if SHORTEST_WORD <= len(word) < SHORTEST:
        return (word + " ",)
    return (word[:n] for n in range(SHORTEST, min(LONGEST, len(word)) + 1))


def count_beginnings(texts: DataFrame) -> DataFrame:
    """``start, in_toxic, in_clean``: how many texts of each class hold a word with that beginning.

    ``texts`` has the columns ``toxic`` and ``words``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for toxic, words in zip(batch["toxic"].to_pylist(), batch["words"]):
                totals[toxic].update({start for word in words.as_py() for start in _beginnings(word)})
        starts = [*{**totals[0], **totals[1]}]
        counts = [pa.array([totals[kind][start] for start in starts], pa.int64()) for kind in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.string()), *counts], ["start", "in_toxic", "in_clean"])

    counted = texts.mapInArrow(count, "start string, in_toxic long, in_clean long")
    return counted.groupBy("start").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))


def learn_lexicon(texts: DataFrame) -> tuple[dict[str, float], float] | None:
    """``(chances, rest)``: how likely a text is toxic given a word's beginning, and given none of them.

    ``texts`` has the columns ``toxic`` (1 or 0) and ``words``; without texts of both
    classes there is no lexicon.  Beginnings are chosen greedily, each time the one that explains most toxic
    texts not yet explained.  Words that toxic texts merely share, such as
    those of copies, are explained by the insults beside them and stay out.
    Only precise beginnings, and which toxic text holds which of them, are gathered.
    """
    sizes = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    n_toxic, n_clean = sizes[1], sizes[0]
    share = F.col("in_toxic") / n_toxic
    precise = (F.col("in_toxic") >= LEAST_TEXTS) & (share >= LEAST_PRECISION * (share + F.col("in_clean") / n_clean))
    good = {start: (toxic, clean) for start, toxic, clean in count_beginnings(texts).where(precise).collect()}
    starts = [*good]

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {start: i for i, start in enumerate(starts)}
        for batch in batches:
            own = [[*{number[s] for word in words.as_py() for s in _beginnings(word) if s in number}] for words in batch["words"]]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.list_(pa.int32()))], ["held"])

    features = [{starts[i] for i in row.held} for row in texts.where("toxic = 1").mapInArrow(held, "held array<int>").toLocalIterator()]
    open_texts = [{*own} for own in features]
    left = Counter(start for own in open_texts for start in own)
    chance = lambda start: (good[start][0] + 0.5) / (sum(good[start]) + 1)
    chances = {start: chance(start) for start in good if good[start][0] >= max(COMMON_TEXTS, COMMON_SHARE * n_toxic)}
    while left:
        start, n = max(left.items(), key=lambda item: (item[1], len(item[0]), item[0]))
        if n < LEAST_TEXTS:
            break
        chances[start] = chance(start)
        for own in open_texts:
            if start in own:
                left.subtract(own)
                own.clear()
        left = +left
    rest = n_toxic - sum(any(start in chances for start in own) for own in features)
    return chances, (rest + 0.5) / (rest + n_clean + 1)


class TextScorer:
    """Chance that a text is toxic, from the restored words in it."""

    def __init__(self, costs: np.ndarray, chances: dict[str, float], rest: float):
        self.restorer, self.chances, self.rest = Restorer(costs), chances, rest
        self.table = WordTable(2, self._score_words)

    def _doubt(self, word: str) -> float:
        """Log chance that the word is harmless."""
        return min((math.log1p(-self.chances[s]) for s in _beginnings(word) if s in self.chances), default=0.0)

    def _score_words(self, words: list[str]) -> np.ndarray:
        readings, doubt = self.restorer.readings, self._doubt
        return np.array([(min(map(doubt, readings(word))), len(word) == 1) for word in words])

    def score(self, texts: list[str]) -> np.ndarray:
        doubts, singles = self.table.sums(texts).T
        for i in np.flatnonzero(singles > 2):
            doubts[i] += sum(map(self._doubt, self.restorer.spaced_words(texts[i])))
        return 1 - (1 - self.rest) * np.exp(doubts)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_texts: int = TRAINING_TEXTS,
) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; ``score`` lies between 0 and 1.

    ``labels`` holds ``id_col`` and ``label_col`` (1: toxic, 0: clean) of the
    rows to learn from; at most ``max_texts`` of each class are used, the
    character model reads all texts.  Null and empty texts score like texts
    without a known insult.  Without labels of both classes every score is 0.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    costs = character_model(texts)
    usable = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("toxic")).where("doc_id IS NOT NULL")
    drawn = [usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id")).limit(max_texts) for kind in (1, 0)]
    chosen = F.broadcast(drawn[0].unionByName(drawn[1]))  # at most twice max_texts rows
    sample = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text IS NOT NULL").join(chosen, "doc_id")

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(costs)
        for batch in batches:
            words = [sorted(restorer.words(text)) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(words, pa.list_(pa.string()))], ["toxic", "words"])

    # Restored once for all passes over the sample.
    training = sample.select(F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(restored, "toxic int, words array<string>").persist()
    lexicon = learn_lexicon(training)
    training.unpersist()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if lexicon is None:
        return rows.select("doc_id", F.lit(0.0).alias("score"))
    chances, rest = lexicon
    shared, key = spark.sparkContext.broadcast((costs, chances, rest)), uuid.uuid4().hex

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = kept(key, lambda: TextScorer(*shared.value))
        for batch in batches:
            if batch.num_rows:
                scores = scorer.score(batch["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
