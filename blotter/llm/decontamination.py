"""Finds training texts that hold copies, edited or not, of benchmark items.

Runs of three words lead from a text to an item.  Of every two neighbouring
runs of an item, only the one that is rarer in the corpus is a seed, so common
phrases raise few false alarms, yet no unedited stretch of four words goes
unseen.  Around the seeds, Smith-Waterman alignment scores how much of the
item the text holds.

Items are taken in blocks of ``BLOCK_ITEMS``; each block is sent to all tasks
and the texts are read once to count its runs and once to search.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = 3

# Neighbouring runs of an item of which the rarest is a seed.
SPREAD = 2

BLOCK_ITEMS = 20_000

# Score from which a text counts as holding an item: 1 is a whole copy.
LEAST_SCORE = 0.5

MATCH, MISMATCH, GAP = 2, -1, -1

_SIGNS = bytes.maketrans(b'.,;:!?"()[]{}|#$%&*<>\n\t\r', b" " * 24)


def words_of(text: str) -> list[bytes]:
    return text.encode(errors="surrogatepass").lower().translate(_SIGNS).split()


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """``(score, start, end)`` of the best local alignment, as a share of the item's own score."""
    column = np.arange(len(text) + 1) * -GAP
    row, starts = np.zeros(len(text) + 1), np.arange(len(text) + 1)
    best = (0.0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(text == word, MATCH, MISMATCH)
        up = row[1:] + GAP
        new = np.concatenate([[0.0], np.maximum(np.maximum(diagonal, up), 0)])
        origin = np.concatenate([[0], np.where(new[1:] == diagonal, starts[:-1], np.where(new[1:] == up, starts[1:], np.arange(1, len(text) + 1)))])
        # A gap in the item carries the best score so far to the right.
        carried = np.maximum.accumulate(new + column)
        source = np.maximum.accumulate(np.where(new + column == carried, np.arange(len(new)), 0))
        row, starts = carried - column, origin[source]
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (float(row[end]), int(starts[end]), end)
    return best[0] / (MATCH * len(item)), best[1], best[2]


# An item's id, and which of the texts under that id it is.
Key = tuple[int, int]


def _seeds(items: dict[Key, list[bytes]], counts: dict[tuple, int]) -> dict[tuple, list[tuple[Key, int]]]:
    """Items and places of each seed."""
    found: dict[tuple, set] = defaultdict(set)
    for key, words in items.items():
        runs = [*zip(*(words[k:] for k in range(RUN)))]
        for start in range(max(1, len(runs) - SPREAD + 1)):
            near = range(start, min(start + SPREAD, len(runs)))
            if near:
                rarest = min(near, key=lambda place: (counts.get(runs[place], 0), runs[place]))
                found[runs[rarest]].add((key, rarest))
    return {run: sorted(places) for run, places in found.items()}


def _search(words: list[bytes], seeds: dict, items: dict[Key, list[bytes]]) -> Iterator[tuple[int, float, int, int]]:
    """The best alignment under every item id that a seed of the text leads to."""
    places: dict[Key, set[int]] = defaultdict(set)
    found: dict[int, tuple[float, int, int]] = {}
    for place, run in enumerate(zip(*(words[k:] for k in range(RUN)))):
        if run in seeds:
            for key, at in seeds[run]:
                places[key].add(place - at)
    for key, offsets in places.items():
        item, best = items[key], found.get(key[0], (0.0, 0, 0))
        done = -len(item) - 1  # below any offset: a text that opens within the item has negative ones
        numbers = {word: i for i, word in enumerate(dict.fromkeys(item))}
        coded = np.array([numbers[word] for word in item])
        slack = len(item) // 2
        for offset in sorted(offsets):
            if offset <= done:
                continue  # within the stretch that was aligned last
            start = max(0, offset - slack)
            stretch = words[start : offset + len(item) + 2 * slack]
            done = offset + slack
            score, a, b = align(coded, np.array([numbers.get(word, -1) for word in stretch]))
            best = max(best, (score, start + a, start + b))
        found[key[0]] = best
    for item_id, best in found.items():
        yield item_id, *best


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    least_score: float = LEAST_SCORE,
) -> DataFrame:
    """``doc_id, item_id, score, start, end`` for every text that holds a copy of an item.

    ``start`` and ``end`` count the text's words.  Items of fewer than three
    words, and null texts or items, match nothing.  Of different items that
    share an id, the one that the text holds best counts; repeated rows change
    nothing.  A text with a null id is reported with a null id.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    usable = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).dropna()
    blocks, block = [], {}
    # All texts of an id go to one block, so that a document is reported once for it.
    for item_id, texts in usable.groupBy("item_id").agg(F.sort_array(F.collect_set("text"))).toLocalIterator():
        for number, words in enumerate(dict.fromkeys(tuple(words_of(text)) for text in texts)):
            block[item_id, number] = list(words)
        if len(block) >= BLOCK_ITEMS:
            blocks.append(_leaks(rows, block, least_score))
            block = {}
    if block or not blocks:
        blocks.append(_leaks(rows, block, least_score))
    return reduce(DataFrame.unionByName, blocks)


def _leaks(rows: DataFrame, items: dict[Key, list[bytes]], least_score: float) -> DataFrame:
    context = rows.sparkSession.sparkContext
    runs = [*{run for words in items.values() for run in zip(*(words[k:] for k in range(RUN)))}]
    numbers = context.broadcast({run: i for i, run in enumerate(runs)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        known = numbers.value
        for batch in batches:
            for text in batch["text"]:
                words = words_of(text.as_py())
                seen.update(filter(known.__contains__, zip(*(words[k:] for k in range(RUN)))))
        places = [known[run] for run in seen]
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(seen.values(), pa.int64())], ["run", "n"])

    totals = rows.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n")).collect()
    model = context.broadcast((_seeds(items, {runs[i]: n for i, n in totals}), items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, known = model.value
        for batch in batches:
            found = [
                (doc_id, *leak)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                for leak in _search(words_of(text.as_py()), seeds, known)
                if leak[1] >= least_score
            ]
            if found:
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), kinds)], ["doc_id", "item_id", "score", "start", "end"])

    return rows.mapInArrow(search, "doc_id long, item_id long, score double, start long, end long")
