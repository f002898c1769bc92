"""Near-repeat analysis: offenses close in space and time, and chains of them.

Two offenses are *near repeats* when they belong to different incidents,
lie within ``radius`` (planar distance in the projected feet coordinates)
and began within ``window_s`` seconds of each other (both bounds inclusive).

Nothing here materialises offense pairs, so a hot location (one address
holding a large share of all rows) cannot blow up quadratically:

* Offenses are grouped into *sites* (distinct coordinates).  Site pairs
  within ``radius`` are found by an equi-join on grid cell and time slot
  together, over distinct sites of a slot.  Their number is bounded by how many
  locations near one another have offenses in the same few days, so it grows
  with the rows and not with the length of the history.
* **Counts**: the offenses of every neighbor site are re-keyed to the site,
  and running totals along the time axis tell how many lie within the
  window of each offense; the same count restricted to the offense's own incident is
  subtracted.  Targets are pre-aggregated per (site, slot, incident, time).
* **Chains** are connected components.  The map and the years are cut into tiles,
  which Spark deals out, each with the offenses just beyond its border.  Within a
  tile, offenses lie in boxes so small that any two in one box are near; boxes that
  are one chain already are not compared again, so crowded places cost little more
  than others.  Chains that share an offense across tiles are then joined
  with the alternating large-star / small-star algorithm (Kiveris et al.,
  "Connected Components in MapReduce and Beyond", SoCC 2014), cutting the
  lineage with a reliable checkpoint each round.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.pairs import listed_pairs
from blotter.session import ensure_checkpoint_dir

RADIUS_FT = 328.0
WINDOW_S = 48 * 3600
SLOT_S = 96 * 3600
_EPOCH = dt.datetime(1970, 1, 1)

# A tile's width in cells and its length in slots of a window, how many cells the radius
# reaches, and offenses dealt to a task.
TILE_CELLS, SPAN_SLOTS, REACH_CELLS, TASK_ROWS = 32, 16, 2, 50_000


def located_points(offenses: DataFrame) -> DataFrame:
    """Located offenses as narrow points, materialised once.

    The points feed the site index and both sides of the neighbor join; a
    reliable checkpoint of these five columns is much cheaper than
    recomputing the offense table for each use, and cuts the lineage.
    """
    ensure_checkpoint_dir(offenses.sparkSession)
    t = F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("first_occurrence_date"))
    return offenses.where(
        F.col("geo_x").isNotNull() & F.col("geo_y").isNotNull() & F.col("first_occurrence_date").isNotNull()
    ).select(
        "offense_id",
        "incident_id",
        F.col("geo_x").alias("sx"),
        F.col("geo_y").alias("sy"),
        t.alias("t"),
    ).checkpoint()


def site_pairs(asking: DataFrame, answering: DataFrame, radius: float = RADIUS_FT) -> DataFrame:
    """Ordered pairs of sites within ``radius`` in the same slot ``k``, each site with itself included.

    Both inputs have the columns ``sx``, ``sy`` and ``k``.
    """
    # A site reaches into at most two cells along each axis.
    width = 2 * radius
    cell = lambda c: F.floor(F.col(c) / width)
    reached = lambda c: F.explode(F.array_distinct(F.array(*(F.floor((F.col(c) + step) / width) for step in (-radius, radius)))))
    probe = (
        asking.select(F.col("sx").alias("ax"), F.col("sy").alias("ay"), "k").distinct()
        .withColumn("cx", reached("ax"))
        .withColumn("cy", reached("ay"))
    )
    build = (
        answering.select(F.col("sx").alias("bx"), F.col("sy").alias("by"), "k").distinct()
        .select("bx", "by", "k", cell("bx").alias("cx"), cell("by").alias("cy"))
    )
    d2 = (F.col("ax") - F.col("bx")) ** 2 + (F.col("ay") - F.col("by")) ** 2
    return probe.join(build, ["cx", "cy", "k"]).where(d2 <= F.lit(radius * radius)).select("ax", "ay", "bx", "by", "k")


def near_repeat_counts(
    offenses: DataFrame,
    radius: float = RADIUS_FT,
    window_s: int = WINDOW_S,
    slot_s: int = SLOT_S,
) -> DataFrame:
    """``offense_id, near_repeats`` for every located offense (0 when it has none)."""
    pts = located_points(offenses)
    queries = pts.withColumn("k", F.floor(F.col("t") / slot_s))
    # An offense is a target in every slot whose queries reach it.
    reached = F.sequence(F.floor((F.col("t") - window_s) / slot_s), F.floor((F.col("t") + window_s) / slot_s))
    targets = pts.withColumn("k", F.explode(reached)).groupBy("sx", "sy", "k", "incident_id", "t").agg(F.count("*").alias("w"))
    pairs = site_pairs(queries, targets, radius)
    targets = targets.withColumnsRenamed({"sx": "bx", "sy": "by"}).join(pairs, ["bx", "by", "k"])
    # Along each site's time axis, a query reads the running total just before its
    # window and at its end; at equal times, ``at`` puts the first reading before
    # the targets and the second one after them.
    none = F.lit(None).cast("long")
    events = targets.select(F.col("ax").alias("sx"), F.col("ay").alias("sy"), "k", "incident_id", "t", F.lit(0).alias("at"), "w", none.alias("offense_id"))
    for at in (-1, 1):
        reading = queries.select(
            "sx", "sy", "k", "incident_id", (F.col("t") + at * window_s).alias("t"), F.lit(at).alias("at"), F.lit(0).cast("long").alias("w"), "offense_id"
        )
        events = events.unionByName(reading)
    so_far = lambda *own: F.sum("w").over(
        Window.partitionBy("sx", "sy", "k", *own).orderBy("t", "at").rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = events.select("offense_id", "at", (so_far() - so_far("incident_id")).alias("others"))
    return totals.where("offense_id IS NOT NULL").groupBy("offense_id").agg(F.sum(F.col("at") * F.col("others")).alias("near_repeats"))


def _join_chains(chain: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``chain`` after joining those of the points ``a[i]`` and ``b[i]``; a chain is named by its first point."""
    while len(a):
        low, high = np.minimum(chain[a], chain[b]), np.maximum(chain[a], chain[b])
        np.minimum.at(chain, high, low)
        while not np.array_equal(chain, chain[chain]):
            chain = chain[chain]
        apart = chain[a] != chain[b]
        a, b = a[apart], b[apart]
    return chain


def _tile_chains(tiles: pa.Table, radius: float, window_s: int) -> pa.Table:
    """``offense_id, part``: the chains within each of some tiles, named by their smallest offense."""
    columns = {name: tiles[name].to_numpy() for name in tiles.column_names}
    _, tile = np.unique(np.stack([columns[name] for name in ("tile_x", "tile_y", "span")]), axis=1, return_inverse=True)
    # Two empty cells and one empty slot lie between neighbors in this order.
    side = TILE_CELLS + 2 * REACH_CELLS + REACH_CELLS
    key = ((tile.reshape(-1) * (SPAN_SLOTS + 2) + columns["slot"]) * side + columns["row"]) * side + columns["col"]
    order = np.argsort(key, kind="stable")
    key, x, y, t, incident, offense = (c[order] for c in (key, *(columns[name] for name in ("sx", "sy", "t", "incident_id", "offense_id"))))
    boxes, start, box = np.unique(key, return_index=True, return_inverse=True)
    end = np.append(start[1:], len(key))

    # Everything in a box is near enough, so two incidents there make it one chain.
    mixed = np.minimum.reduceat(incident, start) != np.maximum.reduceat(incident, start)
    inside = np.flatnonzero(mixed[box])
    chain = _join_chains(np.arange(len(key)), inside, start[box[inside]])

    steps = range(-REACH_CELLS, REACH_CELLS + 1)
    ahead = [(later, up, right) for later in (0, 1) for up in steps for right in steps if (later, up, right) > (0, 0, 0)]
    ahead.sort(key=lambda step: step[1] ** 2 + step[2] ** 2)
    # One offense of each box is tried first: in crowded places that joins most boxes,
    # and boxes that are one chain already need no more comparing.
    for everyone in (False, True):
        for later, up, right in ahead:
            there = boxes + (later * side + up) * side + right
            other = np.minimum(np.searchsorted(boxes, there), len(boxes) - 1)
            first, last = np.minimum.reduceat(chain, start), np.maximum.reduceat(chain, start)
            one = (first == last) & (first[other] == last[other]) & (first == first[other])
            asking = np.flatnonzero((boxes[other] == there) & ~one)
            who = np.flatnonzero(np.isin(box, asking)) if everyone else start[asking]
            with_box = other[box[who]]
            for a, b in listed_pairs(who, start[with_box], end[with_box]):
                near = (x[a] - x[b]) ** 2 + (y[a] - y[b]) ** 2 <= radius * radius
                near &= (np.abs(t[a] - t[b]) <= window_s) & (incident[a] != incident[b])
                chain = _join_chains(chain, a[near], b[near])
    smallest = np.full(len(key), np.iinfo(np.int64).max)
    np.minimum.at(smallest, chain, offense)
    linked = np.bincount(chain, minlength=len(key))[chain] > 1
    return pa.table({"offense_id": offense[linked], "part": smallest[chain][linked]})


def chain_parts(points: DataFrame, radius: float = RADIUS_FT, window_s: int = WINDOW_S) -> DataFrame:
    """``offense_id, part``: for each tile that holds a linked offense, its chain within that tile."""
    # The diagonal of a cell is just within the radius.
    width = radius / 2**0.5 * (1 - 1e-9)
    dealt = points.where("offense_id IS NOT NULL AND abs(sx) < double('infinity') AND abs(sy) < double('infinity')").select(
        "*", F.floor(F.col("sx") / width).alias("col"), F.floor(F.col("sy") / width).alias("row"), F.floor(F.col("t") / window_s).alias("slot")
    )
    tiles = lambda place, size, steps: F.explode(F.array_distinct(F.array(*(F.floor((F.col(place) + step) / size) for step in steps))))
    dealt = (
        dealt.withColumn("tile_x", tiles("col", TILE_CELLS, (-REACH_CELLS, REACH_CELLS)))
        .withColumn("tile_y", tiles("row", TILE_CELLS, (-REACH_CELLS, REACH_CELLS)))
        .withColumn("span", tiles("slot", SPAN_SLOTS, (-1, 0)))
    )
    tasks = max(32, points.count() // TASK_ROWS)
    dealt = dealt.select(
        F.pmod(F.xxhash64("tile_x", "tile_y", "span"), F.lit(tasks)).alias("task"),
        "tile_x", "tile_y", "span", "offense_id", "incident_id", "t",
        F.col("sx").cast("double").alias("sx"), F.col("sy").cast("double").alias("sy"),
        (F.col("col") - F.col("tile_x") * TILE_CELLS + REACH_CELLS).alias("col"),
        (F.col("row") - F.col("tile_y") * TILE_CELLS + REACH_CELLS).alias("row"),
        (F.col("slot") - F.col("span") * SPAN_SLOTS).alias("slot"),
    )
    chains = lambda tiles: _tile_chains(tiles, radius, window_s)
    return dealt.repartition(tasks, "task").groupBy("task").applyInArrow(chains, "offense_id long, part long")


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (smallest node id of its component) for every node with an edge.

    ``edges`` holds undirected ``(u, v)`` pairs in both directions.  Each
    round is one large-star and one small-star step; the edge set is
    checkpointed every round so the lineage stays short.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select("u", "v").checkpoint()
    while True:
        # Large star: link each larger neighbor of u to the minimum of u's closed neighborhood.
        m = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = e.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        e_large = _undirected(large).checkpoint()
        # Small star: link u and each smaller neighbor of u to the minimum among them.
        smaller = e_large.where(F.col("v") < F.col("u"))
        ms = smaller.groupBy("u").agg(F.min("v").alias("m"))
        small = smaller.join(ms, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            ms.select("u", F.col("m").alias("v"))
        )
        e_small = _undirected(small).checkpoint()
        same = e_small.count() == e.count() and e_small.exceptAll(e).limit(1).count() == 0
        e = e_small
        if same:
            break
    labels = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return labels.select(F.col("u").alias("node"), "component")


def near_repeat_chains(offenses: DataFrame, radius: float = RADIUS_FT, window_s: int = WINDOW_S) -> DataFrame:
    """``offense_id, chain_id, chain_size`` for offenses in chains of two or more."""
    # An offense near a border has a part in each of up to eight tiles; they are one chain.
    parts = chain_parts(located_points(offenses), radius, window_s).groupBy("offense_id")
    parts = parts.agg(F.sort_array(F.collect_set("part")).alias("parts")).checkpoint()
    part = F.col("parts")[0].alias("u")
    meets = parts.where(F.size("parts") > 1).select(part, F.explode("parts").alias("v"))
    whole = connected_components(_undirected(meets)).select(F.col("node").alias("u"), "component")
    chains = parts.select("offense_id", part).join(whole, "u", "left")
    chains = chains.select("offense_id", F.coalesce("component", "u").alias("chain_id"))
    sizes = chains.groupBy("chain_id").agg(F.count(F.lit(1)).alias("chain_size"))
    return chains.join(sizes, "chain_id").select("offense_id", "chain_id", "chain_size")
