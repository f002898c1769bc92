"""Token counts under a unigram model, with work shared between words.

New words of a batch enter a trie in alphabetical order.  Each node keeps the
forward score of its prefix, the best log probability of cutting it into
pieces, and the number of pieces, so a prefix that many words share is scored
once.  A word's count is that of its last node.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from blotter.llm.words import WordTable, kept

# Log probability of a byte of a character that no piece covers.
UNKNOWN_BYTE = -20.0


def piece_scores(model_path: str) -> dict[str, float]:
    """Log probabilities of a vocabulary's pieces: the r-th most common has weight 1 / (r + 10)."""
    model = SentencePieceProcessor(model_file=model_path)
    usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    usual.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / (r + 10) for r in range(len(usual))))
    return {model.id_to_piece(i): -math.log(r + 10) - total for r, i in enumerate(usual)}


class PieceTrie:
    """Counts the pieces of words; a word begins with the sign for a space."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)

    def count(self, words: list[str]) -> np.ndarray:
        """Number of pieces of each word; an empty word has none."""
        counts = np.zeros((len(words), 2))
        path = [(0.0, 0)]  # the nodes from the root to the last word's end
        last = ""
        for i in sorted(range(len(words)), key=words.__getitem__):
            if not words[i]:
                continue
            word = "▁" + words[i]
            shared = 0
            for a, b in zip(word, last):
                if a != b:
                    break
                shared += 1
            del path[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                path.append(self._node(word, end, path))
            counts[i] = path[-1][1], 1
            last = word
        return counts

    def _node(self, word: str, end: int, path: list[tuple[float, int]]) -> tuple[float, int]:
        size = len(word[end - 1].encode(errors="surrogatepass"))
        best = path[end - 1][0] + size * UNKNOWN_BYTE, path[end - 1][1] + size
        for start in range(max(0, end - self.longest), end):
            if (score := self.scores.get(word[start:end])) is not None:
                total = path[start][0] + score
                if total > best[0]:
                    best = total, path[start][1] + 1
        return best


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row: words between spaces or line breaks, and their pieces.

    Null and empty texts have none.  ``model_path`` names a sentencepiece
    vocabulary that every worker can read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    key = uuid.uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept(key, lambda: WordTable(2, PieceTrie(piece_scores(model_path)).count))
        for batch in batches:
            tokens, words = table.sums(batch["text"].to_pylist()).astype(np.int64).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words), pa.array(tokens)], ["doc_id", "n_words", "n_tokens"])

    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")
