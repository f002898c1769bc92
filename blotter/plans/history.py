"""Change-feed reports: current state, point-in-time state, history and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import revisions as R
from blotter.operators import validation as V
from blotter.plans.sql_fragments import OFFENSES_CTE, PARSED_REVISION_COLUMNS_SQL, RAW_COLUMNS_SQL
from blotter.plans.quality import offense_table
from blotter.session import new_scratch_path
from blotter.sources import tables

DEFAULT_AS_OF = dt.datetime(2023, 1, 1)


def merge_offense_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ingested offense table, merge the whole feed into it and read it back."""
    path = new_scratch_path(spark, "offenses")
    R.create_offense_table(offense_table(spark, data_dir, in_ranges=True), path, tables.offense_reports(spark, data_dir), in_ranges=True)
    R.merge_into_table(tables.offense_revisions(spark, data_dir), path)
    return R.read_offense_table(spark, path)


def offenses_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The offense table as it stood at ``as_of`` (changes made up to then only)."""
    revisions = R.up_to(tables.offense_revisions(spark, data_dir), as_of)
    return R.apply_revisions(offense_table(spark, data_dir), revisions)


def export_offense_changes(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = DEFAULT_AS_OF,
    end: dt.datetime = dt.datetime(2024, 1, 1),
) -> DataFrame:
    """The net changes that bring a copy of the offense table from ``start`` to ``end``.

    Only offenses with a revision between the two moments can differ, so the
    extract and the feed are cut down to those first.
    """
    feed = tables.offense_revisions(spark, data_dir)
    between = feed.where(F.col("changed_at") > F.lit(min(start, end))).where(F.col("changed_at") <= F.lit(max(start, end)))
    revised = between.select("offense_id").distinct()
    reports = tables.offense_reports(spark, data_dir).join(revised, "offense_id", "left_semi")
    base = V.offense_table(reports, tables.offense_codes(spark, data_dir), tables.neighborhoods(spark, data_dir))
    feed = feed.join(revised, "offense_id", "left_semi")
    before, after = (R.apply_revisions(base, R.up_to(feed, moment)) for moment in (start, end))
    return R.net_changes(before, after)


def offense_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each revision with the interval during which it was the offense's current version."""
    return R.history_versions(tables.offense_revisions(spark, data_dir))


def revision_activity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct revisions and offenses changed per day and change type."""
    return R.activity_by_day(tables.offense_revisions(spark, data_dir))


def category_reclassifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often revisions moved an offense between two categories."""
    return R.category_reclassifications(tables.offense_revisions(spark, data_dir))


def revision_feed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries, orphan changes and changes after a delete."""
    return R.feed_checks(tables.offense_revisions(spark, data_dir), tables.offense_reports(spark, data_dir))


# --- each report's result stated in SQL (DuckDB dialect), checked by the tests ---


def _merge_sql(revision_filter: str) -> str:
    return (
        "WITH " + OFFENSES_CTE + ",\n"
        "latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY offense_id "
        "ORDER BY changed_at DESC, revision_id DESC) AS rn FROM offense_revisions WHERE " + revision_filter + ") WHERE rn = 1)\n"
        "SELECT " + RAW_COLUMNS_SQL + ", CAST(NULL AS BIGINT) AS last_revision_id FROM offenses "
        "WHERE offense_id NOT IN (SELECT offense_id FROM latest) "
        "UNION ALL SELECT " + PARSED_REVISION_COLUMNS_SQL + ", revision_id AS last_revision_id FROM latest "
        "WHERE change_type <> 'delete'"
    )


MERGE_OFFENSE_REVISIONS_SQL = _merge_sql("true")
OFFENSES_AS_OF_SQL = _merge_sql("changed_at <= TIMESTAMP '2023-01-01 00:00:00'")
_COLUMNS = RAW_COLUMNS_SQL.split(", ")
EXPORT_OFFENSE_CHANGES_SQL = (
    "SELECT CASE WHEN a.offense_id IS NULL THEN 'insert' WHEN b.offense_id IS NULL THEN 'delete' ELSE 'update' END AS change_type, "
    + ", ".join(f"CASE WHEN b.offense_id IS NULL THEN a.{c} ELSE b.{c} END AS {c}" if c in ("offense_id", "incident_id") else f"b.{c}" for c in _COLUMNS)
    + " FROM (" + _merge_sql("changed_at <= TIMESTAMP '2023-01-01 00:00:00'") + ") a FULL JOIN ("
    + _merge_sql("changed_at <= TIMESTAMP '2024-01-01 00:00:00'") + ") b ON a.offense_id = b.offense_id WHERE "
    + " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _COLUMNS)
)
OFFENSE_HISTORY_VERSIONS_SQL = (
    "SELECT offense_id, revision_id, change_type, changed_at AS valid_from, "
    "lead(changed_at) OVER w AS valid_to, (lead(changed_at) OVER w IS NULL AND change_type <> 'delete') AS is_current, "
    "offense_category_id, neighborhood_id, victim_count FROM (SELECT DISTINCT * FROM offense_revisions) "
    "WINDOW w AS (PARTITION BY offense_id ORDER BY changed_at, revision_id)"
)
REVISION_ACTIVITY_BY_DAY_SQL = (
    "SELECT CAST(changed_at AS DATE) AS change_date, change_type, count(DISTINCT revision_id) AS revisions, "
    "count(DISTINCT offense_id) AS offenses FROM offense_revisions GROUP BY 1, 2"
)
CATEGORY_RECLASSIFICATIONS_SQL = (
    "SELECT from_category, to_category, count(*) AS changes FROM (SELECT "
    "lag(offense_category_id) OVER w AS from_category, offense_category_id AS to_category, row_number() OVER w AS rn "
    "FROM (SELECT DISTINCT revision_id, offense_id, changed_at, offense_category_id FROM offense_revisions "
    "WHERE change_type IN ('insert', 'update')) WINDOW w AS (PARTITION BY offense_id ORDER BY changed_at, revision_id)) "
    "WHERE rn > 1 AND from_category IS DISTINCT FROM to_category GROUP BY 1, 2"
)
REVISION_FEED_CHECKS_SQL = (
    "WITH d AS (SELECT DISTINCT revision_id, offense_id, changed_at, change_type FROM offense_revisions), "
    "m AS (SELECT *, coalesce(max(CASE WHEN change_type = 'insert' THEN 1 ELSE 0 END) OVER w, 0) AS ins_before, "
    "coalesce(max(CASE WHEN change_type = 'delete' THEN 1 ELSE 0 END) OVER w, 0) AS del_before FROM d "
    "WINDOW w AS (PARTITION BY offense_id ORDER BY changed_at, revision_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) "
    "SELECT 'duplicate_deliveries' AS check, (SELECT count(*) FROM offense_revisions) - (SELECT count(*) FROM d) AS violations "
    "UNION ALL SELECT 'orphan_changes', count(*) FROM m WHERE change_type IN ('update', 'delete') AND ins_before = 0 "
    "AND offense_id NOT IN (SELECT offense_id FROM offense_reports) "
    "UNION ALL SELECT 'changes_after_delete', count(*) FROM m WHERE change_type IN ('insert', 'update') AND del_before = 1"
)
