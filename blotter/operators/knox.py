"""Knox test: do offenses near in place also lie near in time, more than chance would have it?

Pairs of offenses are counted per distance band and time band.  The map is cut into
tiles, and for pairs near in time also the years into slots.  Spark deals out the
tiles, each with the offenses just beyond its border.  Within a tile, offenses lie in
cells: two cells that are in one distance band from end to end count as the
product of their sizes, and only offenses in the other cells are compared one by one.
The denser the map, the smaller the cells, so that few pairs need comparing.

Pairs by distance alone are counted the same way, with all offenses moved to one
moment.  Pairs by time alone come from running totals along the time axis.  Pairs within
one incident are counted the same way and taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.pairs import listed_pairs
from blotter.operators.near_repeats import located_points

# Width of a band in feet and in seconds, and how many bands there are.
BAND_FT, DISTANCE_BANDS = 328, 3
BAND_S, TIME_BANDS = 48 * 3600, 7
REACH_FT, SLOT_S = BAND_FT * DISTANCE_BANDS, BAND_S * TIME_BANDS

# A tile's width in reaches; places that a cell should hold where most offenses are; rows dealt to a task.
TILE, CELL_PLACES, TASK_ROWS = 4, 8, 50_000

_COUNT, _PAIRS = "decimal(19,0)", "decimal(38,0)"


def _band(values: np.ndarray, width: int, bands: int) -> np.ndarray:
    """1 for values from 0 to ``width``, and so on; ``bands + 1`` beyond the last band."""
    found = np.ones(len(values), np.int8)
    for k in range(1, bands + 1):
        found += values > k * width
    return found


def _runs(split: int, timed: bool) -> Iterator[tuple[int, int, int, int, int]]:
    """``later, up, first, last, band``: which cells a cell is compared with, as runs of cells in a row.

    ``later`` is 1 for cells of the next slot.  ``band`` is the distance band that holds all
    pairs of the two cells, 0 where pairs must be compared.  Each pair of cells comes up once.
    """
    steps = np.arange(-split - 1, split + 2)
    sides = np.abs(steps)
    for later in range(1 + timed):
        for up in steps if later else steps[split + 1 :]:
            # A little wider than the cells, whose edges are rounded.
            near = np.hypot(np.maximum(sides - 1, 0), max(abs(up) - 1, 0)) * (REACH_FT / split * (1 - 1e-9))
            far = np.hypot(sides + 1, abs(up) + 1) * (REACH_FT / split * (1 + 1e-9))
            band = _band(near, BAND_FT, DISTANCE_BANDS)
            kind = np.where(timed | (band != _band(far, BAND_FT, DISTANCE_BANDS)), 0, band)
            kind[band > DISTANCE_BANDS] = -1
            if not later and not up:
                kind[steps <= 0] = -1
            for own, run in groupby(zip(kind.tolist(), steps.tolist()), lambda pair: pair[0]):
                if own >= 0:
                    run = [step for _, step in run]
                    yield later, int(up), run[0], run[-1], own


def _count_pairs(tiles: pa.Table, split: int, timed: bool) -> pa.Table:
    """``own, distance_band, time_band, pairs`` of some tiles."""
    columns = {name: tiles[name].to_numpy() for name in tiles.column_names}
    lanes = [columns[name] for name in ("tile_x", "tile_y", "slot", "incident_id", "own")]
    order = np.lexsort(lanes)
    lane = np.empty(len(order), np.int64)
    lane[order] = np.cumsum(np.any([np.diff(c[order], prepend=c[order[:1]]) != 0 for c in lanes], axis=0))
    side = TILE * split + 2 * (split + 1)
    key = ((lane * 2 + columns["later"]) * side + columns["row"]) * side + columns["col"]
    order = np.argsort(key, kind="stable")
    key, x, y, t, n, own, asks = (c[order] for c in (key, *(columns[name] for name in ("x", "y", "t", "n", "own", "asks"))))
    before = np.concatenate([[0], np.cumsum(n)])
    totals = np.zeros((2, DISTANCE_BANDS + 2, TIME_BANDS + 2), np.int64)

    asking = np.flatnonzero(asks)
    cells, starts, cell = np.unique(key[asking], return_index=True, return_inverse=True)
    weights, owns = (np.add.reduceat(n[asking], starts), own[asking][starts]) if len(asking) else (n[:0], own[:0])

    def compare(first: np.ndarray, last: np.ndarray) -> None:
        for a, b in listed_pairs(asking, first, last):
            dx, dy = x[a] - x[b], y[a] - y[b]
            code = own[a] * totals[0].size + _band(np.sqrt(dx * dx + dy * dy), BAND_FT, DISTANCE_BANDS) * totals.shape[2]
            code += _band(np.abs(t[a] - t[b]), BAND_S, TIME_BANDS) if timed else 1
            totals[:] += np.bincount(code, n[a] * n[b], totals.size).astype(np.int64).reshape(totals.shape)

    for kind in (0, 1):  # offenses at one place and moment
        totals[kind, 1, 1] += (n[asking] * (n[asking] - 1) // 2)[own[asking] == kind].sum()
    compare(asking + 1, np.searchsorted(key, cells, "right")[cell])
    for later, up, first, last, band in _runs(split, timed):
        there = cells + (later * side + up) * side
        start, end = np.searchsorted(key, there + first), np.searchsorted(key, there + last, "right")
        if band:
            seen = weights * (before[end] - before[start])
            totals[:, band, 1] += [seen[owns == kind].sum() for kind in (0, 1)]
        else:
            compare(start[cell], end[cell])
    kinds, bands, times = np.nonzero(totals[:, : DISTANCE_BANDS + 1, : TIME_BANDS + 1])
    return pa.table({"own": kinds == 1, "distance_band": bands.astype(np.int32), "time_band": times.astype(np.int32), "pairs": totals[kinds, bands, times]})


def banded_pairs(points: DataFrame, timed: bool = True) -> DataFrame:
    """``own, distance_band, time_band, pairs``: pairs of offenses in both bands.

    ``points`` has the columns ``own, incident_id, x, y, t, n``; only points that agree in
    the first two are paired.  Unless ``timed``, all points count as of one moment.
    """
    if not timed:
        points = points.groupBy("own", "incident_id", "x", "y").agg(F.sum("n").alias("n")).withColumn("t", F.lit(0).cast("long"))
    slot = F.floor(F.col("t") / SLOT_S)
    wide = [F.floor(F.col(axis) / REACH_FT) for axis in "xy"]
    crowds = points.groupBy("own", "incident_id", *wide, slot).agg(F.count("*").cast("double").alias("size"))
    rows, squares = crowds.agg(F.sum("size"), F.sum(F.col("size") * F.col("size"))).first()
    split = min(64, max(1, round((squares / rows / CELL_PLACES) ** 0.5))) if rows else 1

    # Each point goes to its own tile, and to those before it that it can be paired with.
    cells, halo = TILE * split, split + 1
    tiles = lambda cell: F.explode(F.array_distinct(F.array(*(F.floor((F.col(cell) + step) / cells) for step in (-halo, 0, halo)))))
    dealt = (
        points.select("own", "incident_id", "x", "y", "t", "n", *(F.floor(F.col(axis) / (REACH_FT / split)).alias(f"cell_{axis}") for axis in "xy"))
        .withColumn("tile_x", tiles("cell_x"))
        .withColumn("tile_y", tiles("cell_y"))
        .withColumn("later", F.explode(F.array(*map(F.lit, range(1 + timed)))))
        .withColumn("slot", slot - F.col("later"))
        .withColumn("col", F.col("cell_x") - F.col("tile_x") * cells)
        .withColumn("row", F.col("cell_y") - F.col("tile_y") * cells)
        .where("later = 1 OR row >= 0")
    )
    asks = (F.col("later") == 0) & F.col("row").between(0, cells - 1) & F.col("col").between(0, cells - 1)
    tasks = max(32, int((rows or 0) / TASK_ROWS))
    dealt = dealt.select(
        F.pmod(F.xxhash64("own", "incident_id", "tile_x", "tile_y", "slot"), F.lit(tasks)).alias("task"),
        F.col("own").cast("long").alias("own"), "incident_id", "tile_x", "tile_y", "slot", "later",
        (F.col("row") + halo).alias("row"), (F.col("col") + halo).alias("col"), asks.alias("asks"), "x", "y", "t", F.col("n").cast("long").alias("n"),
    )
    count = lambda tiles: _count_pairs(tiles, split, timed)
    counted = dealt.repartition(tasks, "task").groupBy("task").applyInArrow(count, "own boolean, distance_band int, time_band int, pairs long")
    return counted.groupBy("own", "distance_band", "time_band").agg(F.sum(F.col("pairs").cast(_PAIRS)).alias("pairs"))


def pairs_by_time(points: DataFrame) -> DataFrame:
    """``own, time_band, pairs``: pairs of offenses by time alone, from the columns ``own, incident_id, t, n``.

    A time reads how many offenses came before it, and before each band's end ahead of
    it.  The axis is cut into slots as long as all bands together, and offenses also count
    in the slot after their own.
    """
    slot = F.floor(F.col("t") / (TIME_BANDS * BAND_S))
    times = points.groupBy("own", "incident_id", "t").agg(F.sum("n").cast(_COUNT).alias("n")).withColumn("slot", slot)
    zero = F.lit(0).cast(_COUNT)
    targets = times.withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1)))
    events = targets.select("own", "incident_id", "slot", "t", F.lit(1).alias("at"), "n", zero.alias("readers"), F.lit(0).alias("band"))
    band = F.explode(F.sequence(F.lit(0), F.lit(TIME_BANDS))).alias("band")
    readings = times.select("own", "incident_id", "slot", "t", F.lit(0).alias("at"), zero.alias("n"), F.col("n").alias("readers"), band)
    events = events.unionByName(readings.withColumn("t", F.col("t") - F.col("band") * BAND_S))
    before = Window.partitionBy("own", "incident_id", "slot").orderBy("t", "at").rowsBetween(Window.unboundedPreceding, 0)
    read = events.select("own", "at", "band", "readers", F.sum("n").over(before).alias("before")).where("at = 0")
    seen = (F.col("readers") * F.col("before")).cast(_PAIRS)
    # What lies before a band's start but not before its end is in the band.
    sides = F.array(F.struct((F.col("band") + 1).alias("time_band"), seen.alias("pairs")), F.struct(F.col("band").alias("time_band"), (-seen).alias("pairs")))
    parts = read.select("own", F.explode(sides).alias("s")).select("own", "s.*").where(F.col("time_band").between(1, TIME_BANDS))
    at_once = times.select("own", F.lit(1).alias("time_band"), (F.col("n") * (F.col("n") - 1) / 2).cast(_PAIRS).alias("pairs"))
    return parts.unionByName(at_once).groupBy("own", "time_band").agg(F.sum("pairs").alias("pairs"))


def knox_table(offenses: DataFrame) -> DataFrame:
    """``distance_band, time_band, observed, expected`` for every combination of bands.

    Pairs are unordered and belong to different incidents.  ``expected`` is the number of
    pairs to expect if place and time were unrelated: pairs in the distance
    band times pairs in the time band, over all pairs.
    """
    located = located_points(offenses).where(~F.isnan("sx") & ~F.isnan("sy"))
    # Only incidents with several offenses have pairs of their own.
    sizes = located.groupBy("incident_id").agg(F.count("*").cast(_COUNT).alias("size"))
    several = located.join(sizes.where("size > 1").withColumnRenamed("incident_id", "_id"), F.col("incident_id").eqNullSafe(F.col("_id")))
    place = [F.col("sx").alias("x"), F.col("sy").alias("y"), "t"]
    own = several.select(F.lit(True).alias("own"), F.coalesce("incident_id", F.lit(-1)).alias("incident_id"), *place)
    everyone = located.select(F.lit(False).alias("own"), F.lit(0).cast("long").alias("incident_id"), *place)
    points = everyone.unionByName(own).groupBy("own", "incident_id", "x", "y", "t").agg(F.count("*").alias("n")).checkpoint()

    signed = lambda df: df.withColumn("pairs", F.when(F.col("own"), -F.col("pairs")).otherwise(F.col("pairs")))
    total = lambda df, name, *bands: signed(df).groupBy(*bands).agg(F.sum("pairs").alias(name))
    every = F.sum("size").cast(_COUNT)
    every = sizes.agg(((every * (every - 1) - F.sum(F.col("size") * (F.col("size") - 1))) / 2).cast("double").alias("every"))
    band = lambda name, bands: F.explode(F.sequence(F.lit(1), F.lit(bands))).alias(name)
    table = offenses.sparkSession.range(1).select(band("distance_band", DISTANCE_BANDS)).select("*", band("time_band", TIME_BANDS))
    joined = (
        table.join(total(banded_pairs(points), "both", "distance_band", "time_band"), ["distance_band", "time_band"], "left")
        .join(total(banded_pairs(points, timed=False), "near", "distance_band"), "distance_band", "left")
        .join(total(pairs_by_time(points), "close", "time_band"), "time_band", "left")
        .join(F.broadcast(every))  # one row
    )
    number = lambda name: F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    expected = F.when(number("every") > 0, number("near") * number("close") / number("every")).otherwise(0.0)
    return joined.select("distance_band", "time_band", F.coalesce(F.col("both").cast("long"), F.lit(0)).alias("observed"), expected.alias("expected"))
