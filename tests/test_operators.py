"""Unit and property tests of the operators on small rows built here.

The rows are made up for the tests; several are deliberately malformed
(bad time text, NaN coordinates, NULL keys, repeated rows).
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from blotter import schema as S
from blotter.functions.timestamps import parse_time_text
from blotter.operators import aggregates as A
from blotter.operators import cleaning as C
from blotter.operators import profiling as P
from blotter.operators import selection as Sel

# Made-up cleaned-extract rows (seven columns of the golden example), text times.
GOLDEN = [
    ("theft", "12/31/2020 11:59:59 PM", "01/01/2021 12:00:00 AM", -105.0, 39.5, "north", 1),
    ("theft", "1/5/2021 3:04:05 PM", "1/5/2021 4:00:00 PM", -104.5, 40.0, "north", 2),
    ("assault", "01/05/2021 12:00:00 AM", "01/05/2021 12:00:00 PM", None, float("nan"), "south", 5),
    ("theft", "2/1/2021 12:00:00 PM", "2/2/2021 9:00:00 AM", -104.75, 39.75, None, None),
    ("arson", "10/9/2021 1:00:00 AM", "10/9/2021 2:00:00 AM", -105.0, None, "south", 0),
    ("assault", "unknown", "10/10/2021 8:00:00 AM", -104.5, 39.75, "north", 1),
]
GOLDEN_SCHEMA = (
    "offense_category_id string, first_occurrence_date string, reported_date string, "
    "geo_lon double, geo_lat double, neighborhood_id string, victim_count int"
)


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, GOLDEN_SCHEMA)


@pytest.fixture(scope="module")
def golden_clean(golden):
    return C.clean_incidents(golden)


def test_time_text_parsing_is_strict(spark):
    cases = [
        ("1/5/2021 3:04:05 PM", dt.datetime(2021, 1, 5, 15, 4, 5)),
        ("01/05/2021 12:00:00 AM", dt.datetime(2021, 1, 5, 0, 0, 0)),
        ("12/31/2020 12:30:00 PM", dt.datetime(2020, 12, 31, 12, 30, 0)),
        ("3/14/2021 2:30:00 AM", dt.datetime(2021, 3, 14, 2, 30, 0)),
        ("2/30/2021 1:00:00 AM", None),
        ("02/30/2021 01:00:00 AM", None),
        ("1/5/2021 13:04:05 PM", None),
        ("1/5/2021 0:04:05 AM", None),
        ("1/5/2021 3:04 PM", None),
        ("1/5/2021 3:04:60 PM", None),
        ("1/5/2021 3:04:05 pm", None),
        ("001/5/2021 3:04:05 PM", None),
        ("2021-01-05T15:04:05", None),
        (" 1/5/2021 3:04:05 PM", None),
        ("", None),
        ("   ", None),
        ("N/A", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_time_text("s")).collect()]
    assert got == [want for _, want in cases]


def test_parsing_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        df = spark.createDataFrame([("3/14/2021 2:30:00 AM",)], "s string")
        assert df.select(parse_time_text("s")).first()[0] == dt.datetime(2021, 3, 14, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_missing_counts_raw(golden):
    row = P.missing_counts(golden).first().asDict()
    assert row["geo_lon"] == 1 and row["geo_lat"] == 2
    assert row["neighborhood_id"] == 1 and row["victim_count"] == 1
    assert row["first_occurrence_date"] == 0 and row["offense_category_id"] == 0


def test_fill_values(golden_clean):
    rows = {(r.offense_category_id, r.reported_date): r for r in golden_clean.collect()}
    filled = rows[("theft", dt.datetime(2021, 2, 2, 9, 0))]
    assert filled.victim_count == 1  # mean 1.8 truncated toward zero
    assert filled.neighborhood_id == "1"
    nan_row = rows[("assault", dt.datetime(2021, 1, 5, 12, 0))]
    assert nan_row.geo_lon == pytest.approx(-104.75)
    assert nan_row.geo_lat == pytest.approx(39.75)
    assert golden_clean.columns == [
        "offense_category_id", "first_occurrence_date", "reported_date", "geo_lon", "geo_lat",
        "neighborhood_id", "victim_count",
    ]


def test_impute_is_idempotent(golden):
    once = C.impute_mean(golden)
    twice = C.impute_mean(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_impute_keeps_types_and_fails_on_empty_column(spark):
    df = spark.createDataFrame([(-1, None), (-2, None), (-2, None), (None, None)], "a int, b double")
    assert [r.a for r in C.impute_mean(df, ["a"]).collect()] == [-1, -2, -2, -1]
    assert dict(C.impute_mean(df, ["a"]).dtypes)["a"] == "int"
    with pytest.raises(Exception, match="no valid value: b"):
        C.impute_mean(df, ["b"]).collect()
    with pytest.raises(ValueError, match="b"):
        C.fit_means(df, ["b"])


def test_bigint_columns_are_not_imputed_by_default(spark):
    df = spark.createDataFrame([(1, 2), (None, None)], "k bigint, n int")
    assert C.select_numeric_columns(df) == ["n"]
    assert C.impute_mean(df).where(F.col("k").isNull()).count() == 1


def test_time_series_by_day_month_year(golden_clean):
    day = {r.date: r["count"] for r in A.time_series(golden_clean, "day").collect()}
    assert day == {
        dt.date(2020, 12, 31): 1, dt.date(2021, 1, 5): 2, dt.date(2021, 2, 1): 1, dt.date(2021, 10, 9): 1, None: 1
    }
    victims = {r.date: r["count"] for r in A.time_series(golden_clean, "day", "victims").collect()}
    assert victims[dt.date(2021, 1, 5)] == 7
    month = {r.date: (r["count"]) for r in A.time_series(golden_clean, "month").collect()}
    assert month == {"2020-12": 1, "2021-1": 2, "2021-2": 1, "2021-10": 1, None: 1}
    labels = [r.date for r in A.time_series(golden_clean, "month").collect() if r.date]
    assert labels == ["2020-12", "2021-1", "2021-2", "2021-10"]
    year = {r.date: r["count"] for r in A.time_series(golden_clean, "year", "victims").collect()}
    assert year == {"2020": 1, "2021": 8, None: 1}


def test_breakdowns_sorted_and_add_up(golden_clean):
    rows = A.breakdown(golden_clean, S.CATEGORY, "victims").collect()
    assert [(r[0], r[1]) for r in rows] == [("assault", 6), ("theft", 4), ("arson", 0)]
    counts = A.breakdown(golden_clean, S.AREA).collect()
    assert [(r[0], r[1]) for r in counts] == [("north", 3), ("south", 2), ("1", 1)]
    assert sum(r[1] for r in counts) == golden_clean.count()


def test_ties_break_by_key(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "neighborhood_id string")
    assert [r[0] for r in A.breakdown(df, "neighborhood_id").collect()] == ["c", "a", "b"]


def test_victim_distribution(golden_clean):
    rows = [(r.num_victims, r.num_crimes) for r in A.value_counts(golden_clean).collect()]
    assert rows == [(1, 3), (0, 1), (2, 1), (5, 1)]


def test_crosstab_fills_zero_and_numbers_case_variants(spark, golden_clean):
    piv = {r[0]: r.asDict() for r in A.crosstab(golden_clean).collect()}
    assert piv["arson"] == {"offense_category_id": "arson", "1": 0, "north": 0, "south": 1}
    assert piv["theft"]["north"] == 2 and piv["theft"]["1"] == 1
    df = spark.createDataFrame([("x", "A"), ("x", "a"), ("y", None)], "offense_category_id string, neighborhood_id string")
    out = A.crosstab(df)
    assert out.columns == ["offense_category_id", "null", "A", "a_2"]
    assert sorted(map(tuple, out.collect())) == [("x", 0, 1, 1), ("y", 1, 0, 0)]


def test_filter_switches(golden_clean):
    assert Sel.filter_incidents(golden_clean).count() == 6
    assert Sel.filter_incidents(golden_clean, "All", "All", -1).count() == 6
    assert Sel.filter_incidents(golden_clean, min_victims=0).count() == 6
    rows = Sel.map_points(golden_clean, "north", "theft", 2).collect()
    assert [tuple(r) for r in rows] == [("theft", -104.5, 40.0, "north", 2)]
    empty = Sel.map_points(golden_clean, "nowhere")
    assert empty.count() == 0 and empty.columns == Sel.MAP_COLUMNS


def test_size_tiers():
    assert Sel.size_tier_fraction(19_999) == 1.0
    assert Sel.size_tier_fraction(20_000) == 0.5
    assert Sel.size_tier_fraction(30_000) == 0.5
    assert Sel.size_tier_fraction(30_001) == 0.01


def test_map_points_tier_follows_unfiltered_size(spark):
    df = spark.range(40_000).select(
        F.lit("c").alias("offense_category_id"),
        F.lit(0.0).alias("geo_lon"),
        F.lit(0.0).alias("geo_lat"),
        F.when(F.col("id") < 2000, "hot").otherwise("cold").alias("neighborhood_id"),
        F.lit(1).alias("victim_count"),
    )
    by_input = Sel.map_points(df, "hot").count()
    assert by_input < 2000 * 0.01 + 4 * math.sqrt(2000 * 0.01) + 2
    assert Sel.map_points(df, "hot", basis="filtered").count() == 2000


def test_keyed_sample_ignores_partitioning_and_nests(spark):
    df = spark.range(20_000).select((F.col("id") * 7919).alias("offense_id"), F.col("id").alias("v"))
    a = {r.offense_id for r in Sel.sample_fraction(df.repartition(1), 0.1, 42, "offense_id").collect()}
    b = {r.offense_id for r in Sel.sample_fraction(df.repartition(8), 0.1, 42, "offense_id").collect()}
    small = {r.offense_id for r in Sel.sample_fraction(df, 0.02, 42, "offense_id").collect()}
    assert a == b
    assert small <= a
    assert abs(len(a) - 2000) < 4 * math.sqrt(20_000 * 0.1 * 0.9) + 1
    assert Sel.sample_fraction(df, 1.0, 42, "offense_id").count() == 20_000


def test_keyed_sample_keeps_repeats_together(spark):
    df = spark.range(5000).select((F.col("id") % 1000).alias("offense_id"))
    kept = Sel.sample_fraction(df, 0.3, 7, "offense_id").groupBy("offense_id").count()
    assert {r["count"] for r in kept.collect()} == {5}


def test_stratified_rates(spark):
    df = spark.range(40_000).select(
        F.col("id").alias("offense_id"),
        F.when(F.col("id") % 2 == 0, "road-collision").when(F.col("id") % 4 == 1, None).otherwise("theft").alias(
            "offense_category_id"
        ),
    )
    out = Sel.stratified_sample(df, S.CATEGORY, {"road-collision": 0.01}, 0.1)
    counts = {r[0]: r[1] for r in out.groupBy(S.CATEGORY).count().collect()}
    for cat, d, f in (("road-collision", 20_000, 0.01), ("theft", 10_000, 0.1), (None, 10_000, 0.1)):
        assert abs(counts.get(cat, 0) - f * d) <= 4 * math.sqrt(d * f * (1 - f)) + 1


def test_period_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 9, 10, 0),), (None,)], "ts timestamp_ntz")
    rows = A.with_period_labels(A.with_date_parts(df, "ts"), "ts").collect()
    assert rows[0].month_label == "2021-3" and rows[0].year_label == "2021"
    assert rows[0].date_month == dt.date(2021, 3, 1) and rows[0].day == 9
    assert rows[1].month_label is None and rows[1].date_day is None


def test_csv_inference_widens_to_declared_types(spark, tmp_path):
    from blotter.sources.csv import read_csv, write_csv

    # Made-up rows: an id that fits 32 bits and a small code.
    df = spark.createDataFrame([(1000, 7, "a b "), (2000, 8, None)], "incident_id bigint, offense_code int, t string")
    path = str(tmp_path / "csv")
    write_csv(df, path)
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes)["incident_id"] == "int"
    widened = read_csv(spark, path, widen_to=df.schema)
    assert widened.dtypes == df.dtypes
    assert sorted(map(tuple, widened.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_csv_round_trip_keeps_any_text(spark, tmp_path):
    from blotter.sources.csv import read_csv, write_csv

    texts = ["a\nb", "a\r\nb", "\r", 'say "x"', "back\\slash", 'end\\', '\\"', "", None, " spaced ", "a,b", "é", '"', "\n"]
    rows = spark.createDataFrame([(i, text, text) for i, text in enumerate(texts)], "id int, text string, again string")
    path = write_csv(rows, str(tmp_path / "out"))
    assert sorted(read_csv(spark, path, rows.schema).collect()) == sorted(rows.collect())
    assert read_csv(spark, path).count() == len(texts)


def test_merge_gives_the_same_table_in_any_order(spark, small_dir, tmp_path):
    from blotter.operators import revisions as R
    from blotter.plans.quality import offense_table
    from blotter.sources import tables

    base, feed = offense_table(spark, small_dir).checkpoint(), tables.offense_revisions(spark, small_dir)
    middle = feed.selectExpr("percentile_approx(revision_id, 0.5)").first()[0]
    newer, older = feed.where(f"revision_id > {middle}"), feed.where(f"revision_id <= {middle}")
    path = str(tmp_path / "offenses")
    R.create_offense_table(base, path)
    for part in (newer, older, newer):
        R.merge_into_table(part, path)
    found, expected = R.read_offense_table(spark, path), R.apply_revisions(base, feed)
    assert found.count() == expected.count() and found.exceptAll(expected).count() == 0
    assert found.where("last_revision_id IS NOT NULL").count() > 0


def test_map_filters_reach_the_scan_and_keep_filled_rows(spark, odd_dir):
    from blotter.plans import dashboard

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert "EqualTo(neighborhood_id,union-yards)" in plan(dashboard.filter_neighborhood(spark, odd_dir))
    assert "Or(GreaterThanOrEqual(victim_count,2),IsNull(victim_count))" in plan(dashboard.filter_min_victims(spark, odd_dir))
    for area, victims in ((S.NEIGHBORHOOD_FILL, None), (None, 1), (S.NEIGHBORHOOD_FILL, 1)):
        found = dashboard.filter_incidents(spark, odd_dir, area, None, victims)
        expected = Sel.filter_incidents(dashboard.cleaned(spark, odd_dir), area, None, victims).select(*Sel.MAP_COLUMNS)
        assert found.count() == expected.count() > 0
        assert found.exceptAll(expected).count() == 0
