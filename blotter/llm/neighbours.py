"""Approximate nearest neighbours with balanced posting lists.

Cluster centres come from halving a sample again and again, so that lists are
of equal size.  A vector near a boundary is written to several lists, found
through a graph of the centres' neighbours, held in memory.  A query reads the
lists of the nearest centres.  How many it takes to find most neighbours
depends on the number of lists and on the vectors, so it is fitted on the
sample.  Lists grown too long, such as those of a very common vector, are cut
into blocks that are searched apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors that centres are fitted on, at most; chosen by a hash of the id.
SAMPLE_VECTORS = 20_000

# Vectors per list to aim for, lists at most, and vectors of a list searched together.
LIST_VECTORS, MOST_LISTS, BLOCK_VECTORS = 250, 8192, 2000

# Lists a vector is written to: how many at most, and how much farther than the nearest.
WRITTEN, WRITTEN_RATIO = 4, 1.15

# The same for the lists a query reads, where the sample does not call for more.
READ, READ_RATIO = 48, 1.6

# Share of the sample's neighbours that each of the two limits must leave within reach, and vectors that it is fitted with.
WITHIN_REACH, FITTED_VECTORS = 0.975, 500

# Neighbours of a centre in the graph.
DEGREE = 16


def balanced_centres(sample: np.ndarray, lists: int) -> np.ndarray:
    """Means of the parts of ``sample`` after halving it along its longest direction."""
    parts = [sample]
    while len(parts) < lists and max(map(len, parts)) > 1:
        halves = []
        for part in parts:
            if len(part) < 2:
                halves.append(part)
                continue
            centred = part - part.mean(axis=0)
            far = centred[np.argmax((centred**2).sum(axis=1))]
            for _ in range(3):  # power iteration towards the direction of most variance
                far = centred.T @ (centred @ far)
                far /= np.linalg.norm(far) or 1.0
            order = np.argsort(centred @ far, kind="stable")
            halves += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        parts = halves
    return np.array([part.mean(axis=0) for part in parts])


class CentreGraph:
    """Finds near centres by walking from centre to neighbouring centre."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        n = len(centres)
        near = [np.argsort(((centres - c) ** 2).sum(axis=1), kind="stable")[1 : DEGREE + 1] for c in centres]
        # A ring through all centres keeps the graph connected.
        ring = np.column_stack([(np.arange(n) + 1) % n, (np.arange(n) - 1) % n])
        self.graph = np.column_stack([np.array(near).reshape(n, -1), ring]).astype(np.int64)
        self.entries = np.unique(np.linspace(0, n - 1, min(n, 32)).astype(np.int64))

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """``(centres, distances)``: up to ``width`` near centres of each vector, nearest first."""
        beam = np.tile(self.entries, (len(vectors), 1))
        beam, far = self._best(vectors, beam, width)
        while True:
            reached = np.concatenate([beam, self.graph[beam[:, :DEGREE]].reshape(len(vectors), -1)], axis=1)
            wider, farther = self._best(vectors, reached, width)
            if wider.shape == beam.shape and np.array_equal(wider, beam):
                return beam, far
            beam, far = wider, farther

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of each vector to every centre."""
        return np.sqrt(np.maximum((vectors**2).sum(axis=1)[:, None] + (self.centres**2).sum(axis=1) - 2 * vectors @ self.centres.T, 0))

    def nearest(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``search``, but compares all centres and so misses none, however many are asked for."""
        far = self.distances(vectors)
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        return order, np.take_along_axis(far, order, axis=1)

    def written(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Near centres of each vector, and which of them it is written to."""
        near, far = self.search(vectors, READ)
        return near[:, :WRITTEN], far[:, :WRITTEN] <= WRITTEN_RATIO * far[:, :1] + 1e-12

    def _best(self, vectors: np.ndarray, places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        places = np.sort(places, axis=1)
        far = np.sqrt(np.maximum((vectors**2).sum(axis=1)[:, None] + (self.centres**2).sum(axis=1)[places] - 2 * np.take_along_axis(vectors @ self.centres.T, places, axis=1), 0))
        far[:, 1:][places[:, 1:] == places[:, :-1]] = np.inf
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        return np.take_along_axis(places, order, axis=1), np.take_along_axis(far, order, axis=1)


def fitted_reach(graph: CentreGraph, sample: np.ndarray, k: int) -> tuple[int, float]:
    """How many lists a query reads at most, and how much farther than the nearest.

    Neighbours within the sample are farther apart than those among all
    vectors, so the limits are rather too wide than too narrow.
    """
    k = min(k, len(sample) - 1)
    if k < 1:
        return READ, READ_RATIO
    near, kept = map(np.concatenate, zip(*(graph.written(sample[i : i + 500]) for i in range(0, len(sample), 500))))
    places, ratios = [], []
    for i in np.unique(np.linspace(0, len(sample) - 1, FITTED_VECTORS).astype(np.int64)):
        apart = ((sample - sample[i]) ** 2).sum(axis=1)
        apart[i] = np.inf
        closest = np.argpartition(apart, k - 1)[:k]
        far = graph.distances(sample[i : i + 1])[0]
        first = np.where(kept[closest], far[near[closest]], np.inf).min(axis=1)  # the nearest list that holds each neighbour
        places.append(np.searchsorted(np.sort(far), first, side="right"))
        ratios.append(first / far.min() if far.min() > 0 else np.ones(k))
    reach = [np.quantile(np.concatenate(x), WITHIN_REACH, method="higher") for x in (places, ratios)]
    return max(READ, int(reach[0])), max(READ_RATIO, float(reach[1]))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, itself excluded.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id.  Vectors that are null or zero, hold a null or a non-finite
    number, have another length than most, or have no id take no part.
    """
    spark = vectors.sparkSession
    value = F.transform(vector_col, lambda x: x.cast("double"))
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(value, lambda x: x != 0)
    clean = lambda df: df.where(F.col(id_col).isNotNull() & usable).select(F.col(id_col).cast("long").alias("vec_id"), value.alias("vector"))
    base, asked = clean(vectors), clean(queries)
    schema = "query_id long, rank int, vec_id long, score double"
    lengths = base.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    base, asked = (df.where(F.size("vector") == lengths["d"]) for df in (base, asked))

    sample = np.array([row[0] for row in base.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).select("vector").collect()])
    lists = min(MOST_LISTS, -(-lengths["count"] // LIST_VECTORS))
    sample = np.unique(sample, axis=0)
    graph = CentreGraph(balanced_centres(sample, lists))
    read, read_ratio = fitted_reach(graph, np.random.default_rng(0).permutation(sample), k)
    centres = spark.sparkContext.broadcast(graph)

    def written(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return centres.value.written(vectors)

    def asked_for(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near, far = centres.value.nearest(vectors, read)
        return near, far <= read_ratio * far[:, :1] + 1e-12

    def listed(choose):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (batch.slice(k, 500) for batch in batches for k in range(0, batch.num_rows, 500)):
                chosen = [row[own].tolist() for row, own in zip(*choose(_matrix(batch["vector"])))]
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(chosen, pa.list_(pa.int64()))], ["vec_id", "vector", "lists"])

        return run

    kept = "vec_id long, vector array<double>, lists array<long>"
    posted = base.mapInArrow(listed(written), kept).select(F.explode("lists").alias("list"), "vec_id", "vector")
    sizes = F.broadcast(posted.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks")))  # at most MOST_LISTS rows
    posted = posted.join(sizes, "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    asking = asked.mapInArrow(listed(asked_for), kept).select(F.explode("lists").alias("list"), "vec_id", "vector")
    asking = asking.join(sizes.withColumnRenamed("blocks", "cuts"), "list")
    asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))

    found_schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def compare(asking: pa.Table, posted: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if asking.num_rows and posted.num_rows:
            ids, points = posted["vec_id"].to_numpy(), _matrix(posted["vector"])
            for query, vector in zip(asking["vec_id"].to_pylist(), _matrix(asking["vector"])):
                far = np.sqrt(((points - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids, far))[: k + 1]
                out += [(query, int(ids[i]), float(far[i])) for i in best if ids[i] != query]
        return pa.table([pa.array(x, t.type) for x, t in zip(zip(*out) if out else [[]] * 3, found_schema)], found_schema)

    pairs = asking.groupBy("list", "block").cogroup(posted.groupBy("list", "block")).applyInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = pairs.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
