"""Hard negatives: rows of another label that score nearly as high as a positive.

Scores are exact integer inner products of fixed-point vectors, worked out
modulo several small primes in float32 (see ``residues``).  Anchors meet all
rows in blocks of bounded size, first to find each anchor's positives, then to
find the negatives within each positive's window of scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm import residues

# Rows and anchors that meet in one task, and anchors multiplied at a time.
BLOCK_ROWS, STRIP_ANCHORS = 8192, 512

# Squared lengths stay below this, so that scores fit into 64 bits.
MOST_SQUARED = 2.0**62


def fixed_point(rows: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, vector``: rows that take part, components times ``scale`` rounded down.

    Rows without id, label or vector, with a null or non-finite component, or too
    long for 64-bit scores take no part.  Of rows that share an id, the one with the
    least label, then vector, counts.
    """
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    squared = F.aggregate(vector_col, F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale), 2))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite & (squared < MOST_SQUARED)
    own = F.struct(F.col(label_col).alias("label"), vector.cast("array<int>").alias("vector"))
    return (
        rows.where(usable)
        .groupBy(F.col(id_col).cast("long").alias("id"))
        .agg(F.min(own).alias("own"))
        .select("id", "own.label", "own.vector")
    )


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.int64).reshape(table.num_rows, -1)


def _top(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest allowed scores, ties by smaller id."""
    places = np.flatnonzero(allowed)
    if len(places) > count:
        own = scores[places]
        places = places[own >= np.partition(own, len(own) - count)[len(own) - count]]
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def _meet(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], primes: list[int], choose: Callable, schema: str) -> DataFrame:
    """``choose(anchor, ids, labels, scores)`` of every anchor with every block of rows."""
    columns = schema.replace(" long", "").split(", ")

    def run(asking: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if asking.num_rows and block.num_rows:
            ids, labels = block["id"].to_numpy(), np.array(block["label"].to_pylist())
            parts, asked = residues.residues(_matrix(block), primes), residues.residues(_matrix(asking), primes)
            others = asking.drop_columns(["vector"]).to_pylist()
            for i in range(0, len(others), STRIP_ANCHORS):
                scores = residues.multiply([part[i : i + STRIP_ANCHORS] for part in asked], parts, primes)
                for anchor, own in zip(others[i : i + STRIP_ANCHORS], scores):
                    found += choose(anchor, ids, labels, own)
        values = zip(*found) if found else [[]] * len(columns)
        return pa.table([pa.array(column, pa.int64()) for column in values], columns)

    across, down = blocks
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = anchors.withColumn("across", place(across)).withColumn("down", every(down))
    answering = rows.withColumn("down", place(down)).withColumn("across", every(across))
    return asking.groupBy("across", "down").cogroup(answering.groupBy("across", "down")).applyInArrow(run, schema)


def _first(found: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the ``positives`` highest scoring other rows of its
    label.  For each, its negatives are the ``negatives`` highest scoring rows of other
    labels with ``least_percent`` to 100 per cent of the positive's score.  Ties
    go to the smaller id.  Vectors of another length than most take no part.
    """
    spark = rows.sparkSession
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows, anchors = (fixed_point(df, scale, id_col, vector_col, label_col) for df in (rows, anchors))
    squared = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x.cast("long"))
    lengths = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max(squared).alias("largest"))
    most = lengths.where("width > 0").orderBy(F.desc("n"), "width").first()
    if most is None:
        return spark.createDataFrame([], schema)
    rows, anchors = (df.where(F.size("vector") == most["width"]) for df in (rows, anchors))
    asked = anchors.agg(F.count("*"), F.max(squared)).first()
    primes = residues.chosen_primes(most["width"], max(most["largest"], asked[1] or 0))
    blocks = -(-max(asked[0], 1) // BLOCK_ROWS), -(-most["n"] // BLOCK_ROWS)

    def same_label(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        best = _top(scores, ids, (labels == anchor["label"]) & (ids != anchor["id"]), positives)
        return ((anchor["id"], int(ids[i]), int(scores[i])) for i in best)

    def other_labels(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        other = labels != anchor["label"]
        for positive in anchor["positives"]:
            high = positive["positive_score"]
            low = -(-least_percent * high // 100)
            for i in _top(scores, ids, other & (scores <= high) & (scores >= low), negatives):
                yield anchor["id"], positive["positive_id"], int(ids[i]), high, int(scores[i])

    found = _meet(anchors, rows, blocks, primes, same_label, "anchor_id long, positive_id long, positive_score long")
    found = _first(found, ["anchor_id"], "positive_score", "positive_id", positives)
    own = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    pairs = _meet(
        anchors.join(own, "id"), rows, blocks, primes, other_labels,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    ranked = _first(pairs, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
