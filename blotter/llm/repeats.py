"""Removal of long strings that occur more than once in a corpus.

Every string of ``length`` bytes has an anchor: its stretch of ``GRAM`` bytes
with the smallest hash.  Equal strings have equal anchors, so only the
surroundings of anchors that occur twice need comparing.  Equal surroundings
are counted first and compared once; what is left is indexed in bundles with a
run-length index, which holds all surroundings of an anchor together.  An
anchor with too many different surroundings is settled by counting its strings
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.run_length_index import repeated_starts
from blotter.session import new_scratch_path

GRAM = 32

# Bytes that are indexed together, unless one anchor has more.
BUNDLE_BYTES = 1 << 20

# Different surroundings of one anchor that a bundle may hold.
MOST_SURROUNDINGS = 4000

# An anchor that recurs from one string to the next, as in a run of one character, is taken once for so many string lengths.
MERGED_LENGTHS = 16

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, starts, ends, recurs)``: anchors, and the stretch of the strings of ``length`` bytes that each serves.

    Every string has one anchor, so it lies in one stretch only.  ``recurs`` tells
    whether a stretch stands for several equal anchors in a row, and so may repeat within itself.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)
    hashes = data.astype(np.uint64) + np.uint64(1)
    span = 1
    while span < GRAM:
        hashes = (hashes[:-span] * _ODD[0] ^ hashes[:-span] >> np.uint64(29)) + hashes[span:] * _ODD[1]
        span *= 2
    hashes = (hashes ^ hashes >> np.uint64(32)) * _ODD[2]
    # The leftmost of equal hashes wins: the place breaks ties.
    lowest = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes)).astype(np.uint64)
    window, span = length - GRAM + 1, 1
    while span < window:
        step = min(span, window - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    places, starts, counts = np.unique(lowest & np.uint64(0xFFFFFFFF), return_index=True, return_counts=True)
    found = hashes[places.astype(np.int64)].view(np.int64)
    run = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
    since = starts - np.repeat(starts[run], np.diff(np.append(run, len(found))))
    block = since // (MERGED_LENGTHS * length)
    first = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (block[1:] != block[:-1])]))
    last = np.append(first[1:], len(found)) - 1
    return found[first], starts[first], (starts + counts)[last] - 1 + length, last > first


def _runs(covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _bundle_spans(regions: list[bytes], length: int) -> list[list[int]]:
    """For each region, starts and ends of the stretches covered by strings found twice in the bundle."""
    data = np.frombuffer(b"\xff".join(regions) + b"\xff", np.uint8)  # a byte that no UTF-8 text holds
    sizes = np.array([len(x) for x in regions])
    ends = np.cumsum(sizes + 1) - 1
    found = repeated_starts(data, np.repeat(ends, sizes + 1), length)
    change = np.zeros(len(data) + 1, np.int64)
    at = np.flatnonzero(found)
    np.add.at(change, at, 1)
    np.add.at(change, at + length, -1)
    covered = np.cumsum(change)[:-1] > 0
    spans = []
    for start, end in zip((ends - sizes).tolist(), ends.tolist()):
        a, b = _runs(covered[start:end])
        spans.append(np.column_stack([a, b]).ravel().tolist())
    return spans


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``docs``.

    Each byte covered by a string of ``length`` bytes that also starts anywhere
    else, in the same text or another, is removed.  ``removed`` holds the
    maximal removed stretches (``start, end``), ``kept`` the other bytes.  A
    null text counts as empty.  Ids should be unique: rows that share an id are
    taken as distinct texts and lose the stretches of all of them.
    """
    spark = docs.sparkSession
    path = new_scratch_path(spark, "repeats")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    named = rows.where("doc_id IS NOT NULL")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = find_anchors(np.frombuffer(text.as_py(), np.uint8), length)
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays([pa.array([doc_id]), *(pa.array([x]) for x in found)], ["doc_id", "anchors", "starts", "ends", "recurs"])

    schema = "doc_id long, anchors array<long>, starts array<long>, ends array<long>, recurs array<boolean>"
    named.mapInArrow(anchors, schema).write.parquet(f"{path}/anchors")
    found = spark.read.schema(schema).parquet(f"{path}/anchors")
    found = found.select("doc_id", F.explode(F.arrays_zip("anchors", "starts", "ends", "recurs")).alias("at")).select("doc_id", "at.*")
    twice = found.groupBy("anchors").agg(F.count(F.lit(1)).alias("n"), F.max("recurs").alias("recurs")).where("n > 1 OR recurs").select("anchors")
    wanted = found.join(twice, "anchors").groupBy("doc_id").agg(F.collect_list(F.struct("anchors", "starts", "ends", "recurs")).alias("wanted"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, out = set(), []
            for doc_id, text, wanted in zip(batch["doc_id"].to_pylist(), batch["text"], batch["wanted"]):
                text = text.as_py()
                for item in wanted.as_py():
                    start = item["starts"]
                    region = text[start : item["ends"]]
                    digest = xxhash.xxh3_128_digest(region)
                    key = item["anchors"], digest
                    out.append((*key, doc_id, start, len(region), item["recurs"], None if key in seen else region))
                    seen.add(key)
            if out:
                columns = [pa.array(x, t) for x, t in zip(zip(*out), [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()])]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "digest", "doc_id", "start", "size", "recurs", "region"])

    schema = "anchor long, digest binary, doc_id long, start long, size long, recurs boolean, region binary"
    named.join(wanted, "doc_id").mapInArrow(surroundings, schema).write.parquet(f"{path}/regions")
    regions = spark.read.schema(schema).parquet(f"{path}/regions")

    # Surroundings that occur twice are repeats from end to end; one of each is compared with the others.
    kinds = regions.groupBy("anchor", "digest").agg(F.max("recurs").alias("recurs"), F.max("region").alias("region"))
    crowds = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.max("recurs").alias("recurs"))
    crowds = crowds.where("kinds > 1 OR recurs").select("anchor", "kinds")
    kinds = kinds.join(crowds, "anchor")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, anchor = 0, None

        def close() -> pa.RecordBatch:
            spans = _bundle_spans([row[2] for row in held], length)
            columns = [pa.array([r[0] for r in held]), pa.array([r[1] for r in held], pa.binary()), pa.array(spans, pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, ["anchor", "digest", "spans"])

        for batch in batches:
            for row in zip(batch["anchor"].to_pylist(), batch["digest"].to_pylist(), batch["region"].to_pylist()):
                if size >= BUNDLE_BYTES and row[0] != anchor:
                    yield close()
                    held, size = [], 0
                held.append(row)
                size, anchor = size + len(row[2]), row[0]
        if held:
            yield close()

    few = kinds.where(F.col("kinds") <= MOST_SURROUNDINGS).select("anchor", "digest", "region").repartition("anchor").sortWithinPartitions("anchor")
    spans = few.mapInArrow(index, "anchor long, digest binary, spans array<long>").where("size(spans) > 0")
    spans = spans.unionByName(_counted_one_by_one(kinds.where(F.col("kinds") > MOST_SURROUNDINGS), length))

    places = regions.select("anchor", "digest", "doc_id", "start", "size")
    copied = regions.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor", "digest")
    whole = places.join(copied, ["anchor", "digest"]).select("doc_id", F.array("start", F.col("start") + F.col("size")).alias("spans"))
    inner = places.join(spans, ["anchor", "digest"]).select("doc_id", F.transform("spans", lambda x: x + F.col("start")).alias("spans"))
    marks = whole.unionByName(inner).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                text = np.frombuffer(text.as_py(), np.uint8)
                change = np.zeros(len(text) + 1, np.int64)
                edges = np.minimum(np.array(spans.as_py() or [], np.int64), len(text))
                np.add.at(change, edges[::2], 1)
                np.add.at(change, edges[1::2], -1)
                covered = np.cumsum(change)[:-1] > 0
                removed.append([{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in _runs(covered)))])
                kept.append(text[~covered].tobytes())
                sizes.append(len(text))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    return rows.join(marks, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )


def _counted_one_by_one(kinds: DataFrame, length: int) -> DataFrame:
    """The repeated strings of anchors with very many surroundings, found by counting each string."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, digest, region in zip(batch["anchor"].to_pylist(), batch["digest"].to_pylist(), batch["region"].to_pylist()):
                n = len(region) - length + 1
                if n > 0:
                    codes = [xxhash.xxh3_128_digest(region[k : k + length]) for k in range(n)]
                    columns = [pa.array([anchor] * n), pa.array([digest] * n, pa.binary()), pa.array(range(n), pa.int64()), pa.array(codes, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["anchor", "digest", "at", "code"])

    each = kinds.select("anchor", "digest", "region").mapInArrow(strings, "anchor long, digest binary, at long, code binary")
    twice = each.groupBy("code").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("code")
    found = each.join(twice, "code").groupBy("anchor", "digest").agg(F.collect_list("at").alias("at"))
    return found.select("anchor", "digest", F.flatten(F.transform("at", lambda k: F.array(k, k + length))).alias("spans"))
