"""Token files: a corpus as Simple-8b coded ids in ascending document order.

A file set is a Parquet folder.  Each row is one segment: the ids of some
consecutive documents as one coded stream, the offsets of its blocks, and the
ids and lengths of its documents.  ``part`` and ``segment`` give the order of
the segments.  Documents are range-partitioned by id, so tasks write disjoint,
ordered stretches, and a lost task is simply written again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm import simple8b
from blotter.llm.encoding import word_ids

SEGMENT_SCHEMA = (
    "part int, segment int, n_ids long, first_id long, doc_ids array<long>, doc_tokens array<long>,"
    " block_offsets binary, words binary"
)

# A segment is closed once it holds this many ids.
SEGMENT_IDS = 1 << 20


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` to each, and write the ids to ``path``.

    A null text counts as empty.  Rows with a null id come first; rows that
    share an id are all written, in the order of their texts.
    """
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, first = TaskContext.get().partitionId(), 0, 0
        encode = word_ids(tokenizer_path).encode
        doc_ids, pieces, size = [], [], 0

        def close() -> pa.RecordBatch:
            lengths = [len(piece) // 4 for piece in pieces]
            words, offsets = simple8b.encode(np.frombuffer(b"".join(pieces), "<u4"))
            row = [part, segment, sum(lengths), first, doc_ids, lengths, offsets.astype("<u4").tobytes(), words.astype("<u8").tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([value], type=kind) for value, kind in zip(row, _ARROW)], _NAMES)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                pieces.append(encode(text.as_py()) + end)
                doc_ids.append(doc_id)
                size += len(pieces[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield close()
                    segment, first = segment + 1, first + size
                    doc_ids, pieces, size = [], [], 0
        if doc_ids:
            yield close()

    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)


_NAMES = ["part", "segment", "n_ids", "first_id", "doc_ids", "doc_tokens", "block_offsets", "words"]
_ARROW = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` per document: its ids as little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before it.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, offsets = np.frombuffer(row["words"], "<u8"), np.frombuffer(row["block_offsets"], "<u4")
                ids = simple8b.decode(words, offsets, row["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                own = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + (row["before"] + row["first_id"])), pa.array(own, pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    return with_totals_before(segments, "n_ids").mapInArrow(documents, "doc_id long, start long, ids binary")


def with_totals_before(rows: DataFrame, size_col: str) -> DataFrame:
    """Adds ``before``: the sum of ``size_col`` over all parts before the row's own.

    ``part`` numbers the tasks that wrote the rows, so the totals are as few as those tasks.
    """
    totals = rows.groupBy("part").agg(F.sum(size_col).alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return rows.join(F.broadcast(before), "part")
