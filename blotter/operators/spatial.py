"""Spatial analyses: grid density, hotspots, centroids, nearest centroid, k-means.

Nearest-centroid assignment (and the k-means assignment step) compare each
point with a small, size-checked set of centers held as literals in one
array expression, so no join (and no cross product) is planned: every row is
handled where it already is.  Larger sets of centroids are searched through a
grid whose cells widen until the nearest is certain.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter import schema as S
from blotter.functions.geo import grid_cell
from blotter.session import ensure_checkpoint_dir

# Most centers that may be inlined into an expression for nearest-center search.
MAX_INLINE_CENTERS = 5_000


def located(offenses: DataFrame) -> DataFrame:
    """Offenses with both longitude and latitude present."""
    return offenses.where(F.col(S.LON).isNotNull() & F.col(S.LAT).isNotNull())


def grid_density(offenses: DataFrame, cell_size: str = "0.01") -> DataFrame:
    """Offenses and victims per longitude/latitude grid cell."""
    return (
        located(offenses)
        .groupBy(grid_cell(S.LON, cell_size).alias("cell_x"), grid_cell(S.LAT, cell_size).alias("cell_y"))
        .agg(F.count(F.lit(1)).alias("offenses"), F.sum(S.VICTIMS).cast("bigint").alias("victims"))
    )


def top_cells_per_year(offenses: DataFrame, n: int = 10, cell_size: str = "0.01") -> DataFrame:
    """The ``n`` densest cells per year of occurrence, ranked without ties."""
    counts = (
        located(offenses)
        .groupBy(
            "occurred_year",
            grid_cell(S.LON, cell_size).alias("cell_x"),
            grid_cell(S.LAT, cell_size).alias("cell_y"),
        )
        .agg(F.count(F.lit(1)).alias("offenses"))
    )
    w = Window.partitionBy("occurred_year").orderBy(F.col("offenses").desc(), "cell_x", "cell_y")
    return (
        counts.select("*", F.row_number().over(w).cast("int").alias("rank"))
        .where(F.col("rank") <= n)
        .select("occurred_year", "rank", "cell_x", "cell_y", "offenses")
    )


def hotspot_persistence(top_cells: DataFrame) -> DataFrame:
    """For each top cell of a year: its rank the year before and its run of top years.

    ``top_cells`` is the output of :func:`top_cells_per_year`.  ``prev_rank``
    is the cell's rank in the previous year's list (NULL if absent) and
    ``streak_years`` counts consecutive years, up to this one, in which the
    cell made the list.  Windows run per cell over at most one row per year.
    """
    by_cell = Window.partitionBy("cell_x", "cell_y").orderBy("occurred_year")
    prev_year = F.lag("occurred_year").over(by_cell)
    marked = top_cells.select(
        "*",
        F.when(prev_year == F.col("occurred_year") - 1, F.lag("rank").over(by_cell)).alias("prev_rank"),
        (F.col("occurred_year") - F.row_number().over(by_cell)).alias("_island"),
    )
    run = Window.partitionBy("cell_x", "cell_y", "_island").orderBy("occurred_year")
    return marked.select(
        "occurred_year",
        "cell_x",
        "cell_y",
        "rank",
        F.col("prev_rank").cast("int").alias("prev_rank"),
        F.row_number().over(run).cast("int").alias("streak_years"),
    )


def centroids(offenses: DataFrame, by: str = S.AREA) -> DataFrame:
    """Mean longitude and latitude of each key's located offenses."""
    return (
        located(offenses)
        .where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("located"), F.avg(S.LON).alias("lon"), F.avg(S.LAT).alias("lat"))
    )


def _nearest(centers: list[tuple], lon: Column, lat: Column) -> Column:
    """``struct(d2, key)`` of the nearest center (ties: smaller key), as one expression."""
    options = [
        F.struct(
            ((lon - F.lit(float(cx))) * (lon - F.lit(float(cx))) + (lat - F.lit(float(cy))) * (lat - F.lit(float(cy)))).alias("d2"),
            F.lit(key).alias("key"),
        )
        for key, cx, cy in centers
    ]
    return F.array_min(F.array(*options))


def _by_cell(points: DataFrame, size: float, reach: int) -> DataFrame:
    """The points with the grid cells up to ``reach`` cells from their own."""
    around = F.array(*map(F.lit, range(-reach, reach + 1)))
    rows = points.withColumn("_dx", F.explode(around)).withColumn("_dy", F.explode(around))
    place = lambda column, shift: F.floor(F.col(column) / size) + F.col(shift)
    return rows.withColumn("_x", place(S.LON, "_dx")).withColumn("_y", place(S.LAT, "_dy")).drop("_dx", "_dy")


def _nearest_by_grid(targets: DataFrame, centers: DataFrame) -> DataFrame:
    """The rows of ``targets`` with ``best``, a struct of squared distance and key of the nearest center.

    A center found within one cell's width is certain to be the nearest, as the
    cells around a point reach that far; the other points look again in cells
    four times as wide.
    """
    columns = targets.columns
    centers = centers.select(F.col("key"), F.col("lon").alias(S.LON), F.col("lat").alias(S.LAT)).checkpoint()
    bounds = (F.min(S.LON), F.max(S.LON), F.min(S.LAT), F.max(S.LAT), F.count("*"))
    left, right, low, high, number = centers.agg(*bounds).first()
    span = centers.select(S.LON, S.LAT).unionByName(targets.select(S.LON, S.LAT)).agg(*bounds).first()
    widest = 2 * max(span[1] - span[0], span[3] - span[2], 1e-6)
    size = max((max(right - left, high - low)) / number**0.5, widest / 4**12)
    found, open_points = [], targets
    while True:
        listed = _by_cell(centers, size, 0).select("_x", "_y", "key", F.col(S.LON).alias("_lon"), F.col(S.LAT).alias("_lat"))
        d2 = (F.col(S.LON) - F.col("_lon")) ** 2 + (F.col(S.LAT) - F.col("_lat")) ** 2
        near = _by_cell(open_points, size, 1).join(listed, ["_x", "_y"], "left")
        best = F.min(F.when(F.col("key").isNotNull(), F.struct(d2.alias("d2"), "key"))).alias("best")
        rows = near.groupBy(*columns).agg(best).checkpoint()
        if size > widest:
            found.append(rows)
            return reduce(DataFrame.unionByName, found)
        certain = F.coalesce(F.sqrt("best.d2") < size, F.lit(False))
        found.append(rows.where(certain))
        open_points = rows.where(~certain).select(*columns)
        if open_points.isEmpty():
            return reduce(DataFrame.unionByName, found)
        size *= 4


def assign_nearest_centroid(offenses: DataFrame, by: str = S.AREA, key: str = "offense_id") -> DataFrame:
    """Located offenses without ``by`` get the key of the nearest centroid of ``by``.

    Centroids come from the offenses that have a key.
    """
    ensure_checkpoint_dir(offenses.sparkSession)
    # Both the centroids and the offenses to assign come from the located
    # offenses; materialise that narrow set once instead of recomputing it.
    points = located(offenses).select(key, by, S.LON, S.LAT).checkpoint()
    centers = centroids(points, by).select(F.col(by).alias("key"), "lon", "lat")
    targets = points.where(F.col(by).isNull()).select(key, S.LON, S.LAT)
    inline = centers.limit(MAX_INLINE_CENTERS + 1).collect()
    if not inline:
        return targets.select(key, F.lit(None).cast("string").alias(by), F.lit(None).cast("double").alias("distance_deg"))
    if len(inline) <= MAX_INLINE_CENTERS:
        nearest = targets.select(key, _nearest([tuple(row) for row in inline], F.col(S.LON), F.col(S.LAT)).alias("best"))
    else:
        nearest = _nearest_by_grid(targets, centers)
    return nearest.select(key, F.col("best.key").alias(by), F.sqrt("best.d2").alias("distance_deg"))


def kmeans_hotspots(
    offenses: DataFrame,
    k: int = 20,
    seed: int = 42,
    max_rounds: int | None = None,
    tolerance: float = 1e-9,
) -> DataFrame:
    """k spatial hotspots: a fixed point of Lloyd's algorithm on (lon, lat).

    Spark ML's k-means|| picks the starting centers; exact Lloyd rounds then
    run as DataFrame aggregates (one small aggregate per round, k rows to the
    driver) until centers equal the means of their assigned points, with
    ties going to the lower cluster id.  The points are checkpointed once so
    each round rescans only two doubles per offense.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    ensure_checkpoint_dir(offenses.sparkSession)
    points = located(offenses).select(F.col(S.LON).alias("lon"), F.col(S.LAT).alias("lat")).checkpoint()
    vec = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(vec)
    centers = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]

    def round_trip(cs: list[tuple]) -> list:
        best = _nearest(cs, F.col("lon"), F.col("lat"))
        assigned = points.select(best["key"].alias("cluster_id"), "lon", "lat")
        return (
            assigned.groupBy("cluster_id")
            .agg(F.avg("lon").alias("lon"), F.avg("lat").alias("lat"), F.count(F.lit(1)).alias("members"))
            .collect()
        )

    rows = []
    for _ in range(max_rounds) if max_rounds else count():
        rows = round_trip(centers)
        means = {r["cluster_id"]: (r["lon"], r["lat"]) for r in rows}
        missing = [cid for cid, _, _ in centers if cid not in means]
        if missing:
            # An emptied cluster restarts at the point farthest from its center.
            far = _farthest_point(points, centers)
            centers = [(cid, *(far if cid == missing[0] else means.get(cid, (x, y)))) for cid, x, y in centers]
            continue
        shift = max(abs(means[cid][0] - x) + abs(means[cid][1] - y) for cid, x, y in centers)
        centers = [(cid, means[cid][0], means[cid][1]) for cid, _, _ in centers]
        if shift <= tolerance:
            break
    else:
        raise RuntimeError(f"the centers did not settle within {max_rounds} rounds; allow more with max_rounds")
    rows = round_trip(centers)
    spark = offenses.sparkSession
    return spark.createDataFrame(
        [(int(r["cluster_id"]), float(r["lon"]), float(r["lat"]), int(r["members"])) for r in rows],
        "cluster_id int, lon double, lat double, members bigint",
    )


def _farthest_point(points: DataFrame, centers: list[tuple]) -> tuple[float, float]:
    best = _nearest(centers, F.col("lon"), F.col("lat"))
    far = points.agg(F.max_by(F.struct("lon", "lat"), best["d2"]).alias("p")).first()["p"]
    return float(far["lon"]), float(far["lat"])
