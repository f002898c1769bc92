"""Packing documents into fixed-length training sequences along a space-filling curve.

Every document gets a vector of hashed character trigrams, projected to three
dimensions; its place on the Hilbert curve through that space is its key.
Documents are range-sorted by key, so that similar ones are neighbours, and
laid end to end; the line of tokens is cut every ``length`` tokens.  Only the
last sequence can need padding.

Rows are dealt out by ranges of key and id, so a large group of equal texts
spreads over as many tasks as it needs.  The ranges come from a sample, so that
only its keys are worked out twice.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.encoding import word_ids
from blotter.llm.hilbert import hilbert_keys
from blotter.llm.token_files import with_totals_before
from blotter.session import new_scratch_path

# Sampled rows for each range of the curve.
SAMPLED = 20

DIMENSIONS = 3
BITS = 20

# One random direction per hashed trigram and dimension; code 0 stands for no trigram.
_DIRECTIONS = np.random.default_rng(7).standard_normal((DIMENSIONS, 1 << 16)).astype(np.float32)
_DIRECTIONS[:, 0] = 0


def curve_keys(texts: pa.Array) -> np.ndarray:
    """Hilbert key of each text; texts under three bytes get the key of the zero vector."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].astype(np.uint16)
    offsets = offsets - offsets[0]
    sizes = np.diff(offsets)
    points = np.zeros((len(texts), DIMENSIONS))
    if len(data) > 2:
        codes = np.zeros(len(data), np.uint16)
        codes[:-2] = (data[:-2] * np.uint16(40503) ^ data[1:-1] * np.uint16(10007)) * np.uint16(31) ^ data[2:] * np.uint16(2531)
        for last in (1, 2):  # no trigram reaches into the next text
            codes[(offsets[1:] - last)[sizes >= last]] = 0
        full = np.flatnonzero(sizes > 2)
        for k in range(DIMENSIONS):
            if len(full):
                points[full, k] = np.add.reduceat(_DIRECTIONS[k][codes], offsets[full], dtype=np.float64) / sizes[full]
    grid = np.clip((points + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1)
    return hilbert_keys(grid.astype(np.int64), BITS)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of documents in their sequences, with their token ids.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``: a
    piece holds ``length`` of its document's ``doc_tokens`` ids from ``start``
    on, at ``offset`` in its sequence; ``ids`` are little-endian unsigned
    32-bit integers.  ``end_id`` closes every document.  A null text counts as
    empty and a null id stays null; repeated rows are all packed.
    """
    path = new_scratch_path(docs.sparkSession, "packing")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def place(key: int, doc_id: int | None) -> tuple[int, int]:
        return key, -(1 << 63) if doc_id is None else doc_id

    def keyed(bounds: list[tuple[int, int]]):
        """Adds each row's key and the number of its range between ``bounds``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (batch.slice(k, 200) for batch in batches for k in range(0, batch.num_rows, 200)):
                keys = curve_keys(batch["text"])
                ranges = [bisect_right(bounds, place(*row)) for row in zip(keys.tolist(), batch["doc_id"].to_pylist())]
                columns = [pa.array(ranges, pa.int32()), pa.array(keys), batch["doc_id"], batch["text"]]
                yield pa.RecordBatch.from_arrays(columns, ["range", "key", "doc_id", "text"])

        return run

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        encode = word_ids(tokenizer_path).encode
        for batch in batches:
            ids = [np.frombuffer(encode(text.as_py()) + end, "<u4") for text in batch["text"]]
            sizes = np.array([len(x) for x in ids], np.int64)
            starts = first + np.cumsum(sizes) - sizes
            first += int(sizes.sum())
            narrow = ["<u2" if x.max() < 1 << 16 else "<u4" for x in ids]
            stored = pa.array([x.astype(kind).tobytes() for x, kind in zip(ids, narrow)], pa.binary())
            columns = [pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), batch["doc_id"], pa.array(sizes), stored]
            yield pa.RecordBatch.from_arrays(columns, ["part", "first", "doc_id", "doc_tokens", "ids"])

    schema = "part int, first long, doc_id long, doc_tokens long, ids binary"
    kinds = "range int, key long, doc_id long, text string"
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    every = max(1, rows.count() // (SAMPLED * ranges))
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).mapInArrow(keyed([]), kinds).select("key", "doc_id")
    found = sorted(place(*row) for row in sample.collect())
    bounds = [found[len(found) * k // ranges] for k in range(1, ranges)] if found else []
    line = rows.mapInArrow(keyed(bounds), kinds).repartitionById(ranges, "range").select("key", "doc_id", "text")
    line.sortWithinPartitions("key", "doc_id").mapInArrow(encoded, schema).write.parquet(path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                n, at = row["doc_tokens"], row["before"] + row["first"]
                ids = np.frombuffer(row["ids"], "<u2" if len(row["ids"]) == 2 * n else "<u4").astype("<u4").tobytes()
                start = 0
                while start < n:
                    sequence, offset = divmod(at + start, length)
                    size = min(n - start, length - offset)
                    found.append((row["doc_id"], start, size, n, sequence, offset, ids[4 * start : 4 * (start + size)]))
                    start += size
            columns = [pa.array(x, t) for x, t in zip(zip(*found), [pa.int64()] * 6 + [pa.binary()])]
            if found:
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    stored = with_totals_before(docs.sparkSession.read.schema(schema).parquet(path), "doc_tokens")
    return stored.mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
