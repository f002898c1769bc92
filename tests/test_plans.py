"""Plan shape and roll-up properties of the reports on a stored Parquet table."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from blotter.operators import cleaning as C
from blotter.operators import validation
from blotter.plans import analysis, dashboard, history, profile, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report",
    [
        dashboard.incidents_by_month,
        dashboard.category_neighborhood_counts,
        quality.quarantine_offense_reports,
        history.merge_offense_revisions,
        analysis.rolling_28_day_counts,
        analysis.near_repeat_counts,
        profile.sample_fraction,
    ],
)
def test_no_python_evaluation(spark, small_dir, report):
    plan = _plan(report(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(dashboard.filter_category(spark, small_dir))
    assert "EqualTo(offense_category_id,road-collision)" in plan
    assert "incident_address" not in plan


def test_lookups_are_broadcast(spark, small_dir):
    plan = _plan(quality.validate_offense_reports(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_offense_table_shuffles_the_extract_once(spark, small_dir):
    assert _plan(quality.offense_table(spark, small_dir)).count("Exchange hashpartitioning") == 1


def test_stored_offenses_are_shuffled_once_for_each_write(spark, small_dir, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def noted(writer, path, *args, **options):
        if "/rows/" in path:
            plans.append(_plan(writer._df))
        return write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    history.merge_offense_revisions(spark, small_dir)
    assert len(plans) == 2  # the table, and the feed merged into it
    for plan in plans:
        assert plan.count("Exchange rangepartitioning") == 1 and "REBALANCE" not in plan


def test_offenses_with_many_rows_are_combined_first(spark, small_dir, monkeypatch):
    monkeypatch.setattr(validation, "CROWD_ROWS", 1)
    found, expected = quality.offense_table(spark, small_dir, in_ranges=True), quality.offense_table(spark, small_dir)
    assert found.count() == expected.count() > 0 and found.exceptAll(expected).count() == 0


def test_breakdowns_add_up(spark, small_dir):
    total = profile.row_count(spark, small_dir).first()[0]
    for report in (dashboard.incidents_by_neighborhood, dashboard.incidents_by_category, dashboard.incidents_by_day):
        assert sum(r["count"] for r in report(spark, small_dir).collect()) == total
    victims = dashboard.cleaned(spark, small_dir).agg(F.sum("victim_count")).first()[0]
    for report in (dashboard.victims_by_neighborhood, dashboard.victims_by_category, dashboard.victims_by_year):
        assert sum(r["count"] or 0 for r in report(spark, small_dir).collect()) == victims


def test_days_roll_up_to_months_and_years(spark, small_dir):
    days = dashboard.incidents_by_day(spark, small_dir).collect()
    months = Counter()
    years = Counter()
    for r in days:
        key_m = None if r.date is None else f"{r.date.year}-{r.date.month}"
        key_y = None if r.date is None else f"{r.date.year:04d}"
        months[key_m] += r["count"]
        years[key_y] += r["count"]
    assert months == {r.date: r["count"] for r in dashboard.incidents_by_month(spark, small_dir).collect()}
    assert years == {r.date: r["count"] for r in dashboard.incidents_by_year(spark, small_dir).collect()}


def test_pivot_margins_match_breakdowns(spark, small_dir):
    piv = dashboard.category_neighborhood_pivot(spark, small_dir)
    names = piv.columns
    rows = [tuple(r) for r in piv.collect()]
    by_cat = {r[0]: r[1] for r in dashboard.incidents_by_category(spark, small_dir).collect()}
    assert {r[0]: sum(r[1:]) for r in rows} == by_cat
    by_nbhd = {r[0]: r[1] for r in dashboard.incidents_by_neighborhood(spark, small_dir).collect()}
    col_sums = {names[i]: sum(r[i] for r in rows) for i in range(1, len(names))}
    # Of keys that differ only in case, those after the first carry a number.
    expected, seen = {}, Counter()
    for key, count in sorted((("null" if k is None else k), v) for k, v in by_nbhd.items()):
        seen[key.lower()] += 1
        expected[key if seen[key.lower()] == 1 else f"{key}_{seen[key.lower()]}"] = count
    assert col_sums == expected


def test_timestamp_columns_pass_through(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 5, 3, 4, 5),)], "first_occurrence_date timestamp_ntz")
    out = C.parse_timestamps(df, ["first_occurrence_date"])
    assert out.dtypes == df.dtypes and out.first()[0] == dt.datetime(2021, 1, 5, 3, 4, 5)
