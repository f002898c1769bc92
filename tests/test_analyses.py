"""Checks of reports whose result plain SQL cannot state exactly.

Each is compared with a brute-force computation in Python, an exact round
trip, or the stated error bound, on the small and odd table sets.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.functions.pairs import listed_pairs
from blotter.operators import aggregates
from blotter.operators import forecast as FC
from blotter.operators import near_repeats as NR
from blotter.operators import revisions as R
from blotter.operators import spatial, views
from blotter.operators.knox import banded_pairs, knox_table
from blotter.operators.victims import estimate_victims
from blotter.plans import analysis, dashboard, files, history, profile, quality
from blotter.sources import tables
from tests.compare import duckdb_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} table set")
    return path


def _brute_force_components(points):
    """Union-find over every near-repeat pair (quadratic, fine for small sets)."""
    parent = {p[0]: p[0] for p in points}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    degree = Counter()
    for i, (oid, inc, x, y, t) in enumerate(points):
        for oid2, inc2, x2, y2, t2 in points[i + 1:]:
            if inc != inc2 and abs(t - t2) <= NR.WINDOW_S and (x - x2) ** 2 + (y - y2) ** 2 <= NR.RADIUS_FT**2:
                degree[oid] += 1
                degree[oid2] += 1
                ra, rb = find(oid), find(oid2)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for oid in parent:
        groups[find(oid)].append(oid)
    chains = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                chains[m] = (min(members), len(members))
    return degree, chains


def test_knox_table_equals_brute_force(spark, data_dir):
    offenses = quality.offense_table(spark, data_dir)
    rows = offenses.where("geo_x IS NOT NULL AND geo_y IS NOT NULL AND NOT isnan(geo_x) AND NOT isnan(geo_y)").collect()
    x, y = (np.array([row[c] for row in rows]) for c in ("geo_x", "geo_y"))
    t = np.array([row.first_occurrence_date.timestamp() for row in rows])
    incident = np.array([row.incident_id for row in rows])
    i, j = np.triu_indices(len(rows), 1)
    i, j = i[incident[i] != incident[j]], j[incident[i] != incident[j]]
    distance = np.maximum(np.ceil(np.sqrt((x[i] - x[j]) ** 2 + (y[i] - y[j]) ** 2) / 328), 1)
    gap = np.maximum(np.ceil(np.abs(t[i] - t[j]) / (48 * 3600)), 1)
    found = analysis.knox_near_repeat_table(spark, data_dir).collect()
    assert len(found) == 21
    for row in found:
        near, close = distance == row.distance_band, gap == row.time_band
        assert row.observed == (near & close).sum()
        assert row.expected == pytest.approx(near.sum() * close.sum() / len(i))


def test_knox_table_with_a_busy_place(spark):
    # Made-up offenses: thousands at one place and moment, some a band away, and one large incident.
    rows = [(k, k, 1000.0, 1000.0, 0) for k in range(3000)] + [(k, k, 1328.0, 1000.0, 50) for k in range(3000, 3010)]
    rows += [(k, 9999, 1000.0, 1000.0, 0) for k in range(4000, 6000)]
    frame = spark.createDataFrame(rows, "offense_id long, incident_id long, geo_x double, geo_y double, h int")
    frame = frame.withColumn("first_occurrence_date", F.expr("timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, h)"))
    found = {(row.distance_band, row.time_band): (row.observed, row.expected) for row in knox_table(frame).collect()}
    here = 5000 * 4999 // 2 - 2000 * 1999 // 2
    near = here + 45 + 5000 * 10
    assert found[1, 1] == (here + 45, pytest.approx(near * (here + 45) / near))
    assert found[1, 2][0] == 5000 * 10 and sum(n for n, _ in found.values()) == near
    assert [tuple(row)[2:] for row in knox_table(frame.where("h < 0")).collect()] == [(0, 0.0)] * 21


def test_knox_pairs_on_a_crowded_map(spark):
    # Made-up places so close together that most pairs lie in cells counted as a whole.
    places = np.random.default_rng(5).integers(-1500, 1500, (4000, 2)).astype(float)
    frame = spark.createDataFrame([(k % 2 == 1, k // 2 % 2, *place, k) for k, place in enumerate(places.tolist())], "own boolean, incident_id long, x double, y double, t long")
    points = frame.groupBy(*frame.columns).agg(F.count("*").alias("n"))
    found = {(row.own, row.distance_band): row.pairs for row in banded_pairs(points, timed=False).collect()}
    expected = Counter()
    for k in range(4):
        x, y = places[k::4].T
        i, j = np.triu_indices(len(x), 1)
        bands = np.maximum(np.ceil(np.sqrt((x[i] - x[j]) ** 2 + (y[i] - y[j]) ** 2) / 328), 1)
        expected.update({(k % 2 == 1, band): int((bands == band).sum()) for band in (1, 2, 3)})
    assert found == expected


def test_nowcast_reads_the_offenses_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def read(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = [("2020-01-05", "2020-01-06"), ("2020-01-07", "2020-02-01"), ("2020-02-03", "2020-02-04")]
    frame = spark.createDataFrame(rows, "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("first_occurrence_date"), F.col("b").cast("timestamp_ntz").alias("reported_date")
    )
    found = FC.nowcast_months(frame.mapInArrow(read, frame.schema)).orderBy("date_month").collect()
    assert [(row.reported, row.expected_total) for row in found] == [(2, 2.0), (1, 2.0)]
    assert seen.value == len(rows)


def test_near_repeats_match_brute_force(spark, data_dir):
    offenses = quality.offense_table(spark, data_dir)
    pts = [
        (r.offense_id, r.incident_id, r.geo_x, r.geo_y, int(r.first_occurrence_date.timestamp()))
        for r in offenses.where(F.col("geo_x").isNotNull() & F.col("geo_y").isNotNull()).collect()
    ]
    # Wall-clock times compared as naive datetimes: shift-free, exact seconds.
    degree, chains = _brute_force_components(pts)
    counts = {r.offense_id: r.near_repeats for r in NR.near_repeat_counts(offenses).collect()}
    assert counts == {p[0]: degree.get(p[0], 0) for p in pts}
    got = {r.offense_id: (r.chain_id, r.chain_size) for r in NR.near_repeat_chains(offenses).collect()}
    assert got == chains


def test_chains_across_tiles_match_brute_force(spark):
    # Made-up offenses around a corner where tiles of the map and of time meet.
    rng = np.random.default_rng(8)
    places, times = rng.integers(-3000, 3000, (1500, 2)), rng.integers(-4 * NR.WINDOW_S, 4 * NR.WINDOW_S, 1500)
    points = [(k, k // 3, float(x), float(y), int(t)) for k, ((x, y), t) in enumerate(zip(places.tolist(), times))]
    offenses = spark.createDataFrame(points, "offense_id long, incident_id long, geo_x double, geo_y double, t long").withColumn(
        "first_occurrence_date", F.timestamp_seconds("t").cast("timestamp_ntz")
    )
    got = {r.offense_id: (r.chain_id, r.chain_size) for r in NR.near_repeat_chains(offenses).collect()}
    assert got == _brute_force_components(points)[1]


def test_chains_of_a_crowded_place_compare_few_pairs(monkeypatch):
    # Made-up offenses of one moment in sixteen neighboring boxes.
    n, compared = 8000, []
    col, row = np.random.default_rng(9).integers(0, 4, (2, n))
    table = {"sx": col * 231.0, "sy": row * 231.0, "col": col, "row": row, "offense_id": np.arange(n), "incident_id": np.arange(n)}
    table |= {name: np.zeros(n, np.int64) for name in ("tile_x", "tile_y", "span", "slot", "t")}

    def counted(*ranges):
        for a, b in listed_pairs(*ranges):
            compared.append(len(a))
            yield a, b

    monkeypatch.setattr(NR, "listed_pairs", counted)
    found = NR._tile_chains(pa.table(table), NR.RADIUS_FT, NR.WINDOW_S)
    assert found.num_rows == n and set(found["part"].to_pylist()) == {0}
    assert sum(compared) < 20 * n


def test_site_pairs_across_cell_edges(spark):
    # Made-up sites on a grid of half the radius, so that many lie on edges and exactly a radius apart.
    sites = [(x * 164.0, y * 164.0, k) for x in range(-5, 6) for y in range(-5, 6) for k in (0, 1)]
    frame = spark.createDataFrame(sites, "sx double, sy double, k long")
    found = Counter(tuple(row) for row in NR.site_pairs(frame, frame).collect())
    near = [(*a[:2], *b) for a in sites for b in sites if a[2] == b[2] and (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= 328**2]
    assert found == Counter(near)


def test_connected_components_on_a_long_path(spark):
    n = 200
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1)] + [(1000, 1001)], "u bigint, v bigint")
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    labels = {r.node: r.component for r in NR.connected_components(both).collect()}
    assert labels == {**{i: 0 for i in range(n)}, 1000: 1000, 1001: 1000}


def test_ingest_partitions_every_offense(spark, data_dir):
    offenses = quality.offense_table(spark, data_dir).select("offense_id")
    quarantined = quality.quarantine_offense_reports(spark, data_dir).select("offense_id").distinct()
    raw_ids = tables.offense_reports(spark, data_dir).select("offense_id").distinct()
    loaded = {r[0] for r in offenses.collect()}
    held = {r[0] for r in quarantined.collect()}
    assert not loaded & held
    assert loaded | held == {r[0] for r in raw_ids.collect()}
    assert offenses.count() == len(loaded)


def test_ingest_job_writes_partitioned_tables(spark, data_dir):
    df = quality.ingest_offense_reports(spark, data_dir)
    assert df.columns[-2:] == ["occurred_year", "occurred_month"]
    lazy = quality.offense_table(spark, data_dir)
    assert df.count() == lazy.count()
    assert df.exceptAll(lazy.select(*df.columns)).count() == 0


def test_merge_is_idempotent(spark, data_dir):
    base = quality.offense_table(spark, data_dir)
    feed = tables.offense_revisions(spark, data_dir)
    once = R.apply_revisions(base, feed)
    twice = R.apply_revisions(once, feed.unionByName(feed))
    assert once.drop("last_revision_id").exceptAll(twice.drop("last_revision_id")).count() == 0
    assert once.count() == twice.count()


def test_as_of_bounds(spark, data_dir):
    import datetime as dt

    merged = history.merge_offense_revisions(spark, data_dir)
    late = history.offenses_as_of(spark, data_dir, dt.datetime(2100, 1, 1))
    early = history.offenses_as_of(spark, data_dir, dt.datetime(1900, 1, 1))
    assert late.exceptAll(merged).count() == 0 and merged.exceptAll(late).count() == 0
    assert early.where(F.col("last_revision_id").isNotNull()).count() == 0
    assert early.count() == quality.offense_table(spark, data_dir).count()


def test_kmeans_is_a_fixed_point(spark, data_dir):
    centers = analysis.hotspot_kmeans(spark, data_dir, k=20).collect()
    assert len(centers) == 20
    assert len({(c.lon, c.lat) for c in centers}) == 20
    pts = (
        quality.offense_table(spark, data_dir)
        .where(F.col("geo_lon").isNotNull() & F.col("geo_lat").isNotNull())
        .select("geo_lon", "geo_lat")
        .collect()
    )
    ordered = sorted(centers, key=lambda c: c.cluster_id)
    sums = defaultdict(lambda: [0.0, 0.0, 0])
    for lon, lat in pts:
        best = min(ordered, key=lambda c: ((lon - c.lon) ** 2 + (lat - c.lat) ** 2, c.cluster_id))
        s = sums[best.cluster_id]
        s[0] += lon
        s[1] += lat
        s[2] += 1
    for c in ordered:
        lon_sum, lat_sum, n = sums[c.cluster_id]
        assert n == c.members and n > 0
        assert abs(lon_sum / n - c.lon) <= 1e-6 and abs(lat_sum / n - c.lat) <= 1e-6


def test_approx_distinct_addresses_within_bound(spark, data_dir):
    got = {r[0]: r[1] for r in analysis.approx_distinct_addresses(spark, data_dir).collect()}
    _, exact = duckdb_rows(
        data_dir, "SELECT neighborhood_id, count(DISTINCT incident_address) FROM offense_reports GROUP BY 1"
    )
    for key, n in exact:
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_approx_quantiles_are_actual_delays_near_rank(spark, data_dir):
    offenses = quality.offense_table(spark, data_dir)
    delays = defaultdict(list)
    for r in offenses.select(
        "offense_category_id", F.timestamp_diff("SECOND", "first_occurrence_date", "reported_date").alias("s")
    ).collect():
        delays[r[0]].append(r[1] / 3600.0)
    for r in analysis.approx_report_delay_quantiles(spark, data_dir).collect():
        values = sorted(delays[r.offense_category_id])
        n = len(values)
        for q, v in ((0.5, r.delay_q50), (0.9, r.delay_q90), (0.99, r.delay_q99)):
            assert any(math.isclose(v, x, rel_tol=1e-12, abs_tol=1e-9) for x in values)
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_top_addresses_thresholds(spark, data_dir):
    got = {r[0]: r[1] for r in analysis.approx_top_addresses(spark, data_dir).collect()}
    _, exact = duckdb_rows(
        data_dir,
        "SELECT incident_address, count(*) FROM offense_reports WHERE incident_address IS NOT NULL GROUP BY 1",
    )
    total = sum(n for _, n in exact)
    for addr, n in exact:
        if n >= 0.001 * total:
            assert abs(got[addr] - n) <= 0.0005 * total
        if n < 0.0005 * total:
            assert addr not in got


def test_sampled_estimates_within_bound(spark, data_dir):
    got = {r[0]: r[1] for r in profile.sampled_category_estimates(spark, data_dir).collect()}
    full = {r[0]: r[1] for r in dashboard.incidents_by_category(spark, data_dir).collect()}
    for cat, n in full.items():
        if n >= 100:
            assert abs(got.get(cat, 0) - n) <= 400 * math.sqrt(n * 0.0099) + 100


def test_csv_round_trip_is_exact(spark, data_dir):
    back = files.csv_sink_single_file(spark, data_dir)
    cleaned = dashboard.cleaned(spark, data_dir)
    assert back.dtypes == cleaned.dtypes
    assert back.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(back).count() == 0


def test_cleaning_job_writes_one_file_and_refuses_overwrite(spark, tmp_path, small_dir):
    out = str(tmp_path / "cleaned")
    report = files.run_cleaning_job(tables.offense_reports(spark, small_dir), out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        assert fh.readline().strip().split(",")[:2] == ["offense_type_id", "offense_category_id"]
    assert report.row_count == tables.offense_reports(spark, small_dir).count()
    assert report.missing_after["neighborhood_id"] == 0 and report.missing_after["victim_count"] == 0
    with pytest.raises(Exception):
        files.run_cleaning_job(tables.offense_reports(spark, small_dir), out)


def test_forecast_shape(spark, data_dir):
    rows = analysis.monthly_count_forecast(spark, data_dir, horizon=3).collect()
    per_key = Counter(r.neighborhood_id for r in rows)
    assert set(per_key.values()) == {3}
    assert all(r.forecast_offenses >= 0 for r in rows)


def test_forecast_covers_the_whole_history(spark):
    # Made-up rows: "up" gains one offense a month over 30 months, "old" has rows in the first month only.
    rows = [("up", f"{2020 + m // 12}-{m % 12 + 1:02d}-05") for m in range(30) for _ in range(m + 1)] + [("old", "2020-01-09")]
    df = spark.createDataFrame(rows, "neighborhood_id string, t string").select(
        "neighborhood_id", F.col("t").cast("timestamp_ntz").alias("first_occurrence_date")
    )
    got = {(r.neighborhood_id, str(r.date_month)): r.forecast_offenses for r in FC.monthly_trend_forecast(df).collect()}
    assert len(got) == 6
    assert [round(got["up", f"2022-{m:02d}-01"], 6) for m in (7, 8, 9)] == [31, 32, 33]
    one_month = FC.monthly_trend_forecast(df.where("neighborhood_id = 'old'")).collect()
    assert [r.forecast_offenses for r in one_month] == [1, 1, 1]


def test_nearest_centroids_found_through_the_grid(spark, monkeypatch):
    """More centroids than fit into an expression, unevenly spread, with points far from all of them."""
    rng = np.random.default_rng(7)
    centers = np.concatenate([rng.normal(0, 0.01, (5500, 2)), rng.normal(3, 1, (50, 2))]).round(6)
    points = np.concatenate([rng.normal(0, 0.02, (200, 2)), rng.normal(3, 2, (50, 2)), [[80.0, -60.0]], centers[:5]])
    rows = [(i, f"n{i:05d}", *map(float, c)) for i, c in enumerate(centers)]
    rows += [(i, None, *map(float, p)) for i, p in enumerate(points, 10_000)]
    frame = spark.createDataFrame(rows, "offense_id long, neighborhood_id string, geo_lon double, geo_lat double")
    found = spatial.assign_nearest_centroid(frame).collect()
    assert len(found) == len(points)
    for row in found:
        apart = np.sqrt(((centers - points[row.offense_id - 10_000]) ** 2).sum(axis=1))
        assert row.distance_deg == pytest.approx(apart.min(), abs=1e-12)
        assert apart[int(row.neighborhood_id[1:])] == pytest.approx(apart.min(), abs=1e-12)


def test_crosstab_has_no_limit_of_values(spark):
    usual = spark.conf.get("spark.sql.pivotMaxValues")
    spark.conf.set("spark.sql.pivotMaxValues", "5")
    try:
        frame = spark.range(50).selectExpr("'a' AS offense_category_id", "concat('n', id) AS neighborhood_id")
        assert aggregates.crosstab(frame).first()[1:] == (1,) * 50
    finally:
        spark.conf.set("spark.sql.pivotMaxValues", usual)


def test_estimated_victims_beat_the_mean_and_ignore_held_out_counts(spark, data_dir):
    offenses = quality.offense_table(spark, data_dir).select("offense_id", "incident_id", "offense_type_id", "offense_category_id", "victim_count").checkpoint()
    held_out = F.coalesce(F.col("victim_count").isNotNull() & (F.col("incident_id") % 5 == 0), F.lit(False))
    found = {row.offense_id: (row.held_out, row.estimated_victims) for row in analysis.estimate_missing_victims(spark, data_dir).collect()}
    rows = offenses.withColumn("test", held_out).collect()
    assert set(found) == {row.offense_id for row in rows if row.test or row.victim_count is None}
    mean = np.mean([row.victim_count for row in rows if row.victim_count is not None and not row.test])
    own = [(found[row.offense_id][1], row.victim_count) for row in rows if row.test]
    assert all(found[row.offense_id][0] == row.test for row in rows if row.offense_id in found)
    if os.path.basename(data_dir) == "sf0.001":
        assert np.mean([(a - b) ** 2 for a, b in own]) <= 0.95 * np.mean([(mean - b) ** 2 for _, b in own])
    # Other held-out counts change no estimate.
    changed = offenses.withColumn("victim_count", F.when(held_out, 999).otherwise(F.col("victim_count")))
    again = estimate_victims(changed, F.col("incident_id") % 5 == 0).collect()
    assert {row.offense_id: (row.held_out, row.estimated_victims) for row in again} == found


def test_victims_are_estimated_without_any_known_count(spark):
    frame = spark.createDataFrame([(1, None, None, None)], "offense_id long, offense_type_id string, offense_category_id string, victim_count int")
    assert [tuple(row) for row in estimate_victims(frame, F.lit(True)).collect()] == [(1, False, 0.0)]


def test_exported_changes_bring_a_copy_up_to_date(spark, data_dir):
    start, end = dt.datetime(2022, 5, 1), dt.datetime(2023, 2, 1)
    before, after = (history.offenses_as_of(spark, data_dir, moment).drop("last_revision_id") for moment in (start, end))
    for a, b, first, last in ((start, end, before, after), (end, start, after, before)):
        changes = history.export_offense_changes(spark, data_dir, a, b).checkpoint()
        assert changes.count() == changes.select("offense_id").distinct().count() > 0
        brought = first.join(changes, "offense_id", "left_anti").select(*last.columns)
        brought = brought.unionByName(changes.where("change_type <> 'delete'").drop("change_type"))
        assert brought.exceptAll(last).isEmpty() and last.exceptAll(brought).isEmpty()
    assert history.export_offense_changes(spark, data_dir, start, start).isEmpty()


def test_stored_views_are_replaced_and_read_by_name(spark, small_dir, tmp_path):
    path, cleaned = str(tmp_path / "views"), dashboard.cleaned(spark, small_dir)
    views.publish_views(cleaned, path)
    size = cleaned.count()
    for name in views.VIEWS:
        view = views.read_view(spark, path, name)
        assert view.agg(F.sum("crimes")).first()[0] == size
        assert [row[0] for row in view.select("view").distinct().collect()] == [name]
    views.publish_views(cleaned.where("victim_count = 1"), path)
    assert views.read_view(spark, path, "victim_count").select("num_victims").collect() == [(1,)]
    views.publish_views(cleaned.limit(0), path)
    assert views.read_view(spark, path).isEmpty()
