"""Profiling and cleaning steps applied to the raw extract, one report each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schema as S
from blotter.functions.timestamps import parse_time_text
from blotter.operators import aggregates as A
from blotter.operators import cleaning as C
from blotter.operators import profiling as P
from blotter.operators import selection as Sel
from blotter.plans.sql_fragments import RAW_COLUMNS_SQL, WITH_CLEANED, parse_time_sql
from blotter.sources import tables


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of the raw extract, in table order (no data read)."""
    return P.schema_profile(spark.read.parquet(tables.table_path(data_dir, "offense_reports")))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the raw extract, repeats included."""
    return P.row_count(tables.offense_reports(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column, rows that are NULL (or NaN in the double columns)."""
    return P.missing_counts(tables.offense_reports(spark, data_dir))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extract with NULL/NaN in int and double columns replaced by the column mean."""
    return C.impute_mean(tables.offense_reports(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract's three time columns parsed strictly, with ``offense_id``."""
    raw = tables.offense_reports(spark, data_dir)
    return C.parse_timestamps(raw.select("offense_id", *S.TIME_COLUMNS), S.TIME_COLUMNS)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extract without the eight columns the cleaning job drops."""
    return C.drop_columns(tables.offense_reports(spark, data_dir), S.CLEAN_DROPPED)


def select_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract's int, float and double columns."""
    raw = tables.offense_reports(spark, data_dir)
    return raw.select(*C.select_numeric_columns(raw))


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extract with a missing neighborhood written as the text ``1``."""
    return C.fill_constant(tables.offense_reports(spark, data_dir), S.AREA, S.NEIGHBORHOOD_FILL)


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning transformation alone: twelve cleaned columns, one row per raw row."""
    return C.clean_incidents(tables.offense_reports(spark, data_dir))


def sample_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Repeatable Bernoulli sample of raw rows, chosen per ``offense_id``."""
    return Sel.sample_fraction(tables.offense_reports(spark, data_dir), fraction, seed, key="offense_id")


def sample_by_size(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Raw rows thinned by the table-size tier, chosen per ``offense_id``."""
    return Sel.sample_by_size(tables.offense_reports(spark, data_dir), seed=seed, key="offense_id")


def stratified_sample_by_category(
    spark: SparkSession,
    data_dir: str,
    fractions: dict | None = None,
    default: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Raw rows sampled per (category, offense_id) with a rate per category.

    By default the dominant ``road-collision`` category is thinned to 1% and
    every other category (NULL included) kept at 10%.
    """
    rates = {"road-collision": 0.01} if fractions is None else fractions
    return Sel.stratified_sample(
        tables.offense_reports(spark, data_dir), S.CATEGORY, rates, default, seed, "offense_id"
    )


def _occurred(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.offense_reports(spark, data_dir)
    return raw.select("offense_id", parse_time_text(S.TIME).alias("occurred"))


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts and period labels of each raw row's first occurrence."""
    df = A.with_date_parts(_occurred(spark, data_dir), "occurred")
    return A.with_period_labels(df, "occurred")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day of month of each raw row's first occurrence."""
    return A.with_date_parts(_occurred(spark, data_dir), "occurred")


def sampled_category_estimates(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Offense rows per category estimated from a keyed sample, scaled up.

    Raw rows are sampled per ``offense_id`` before cleaning, so the scan
    shrinks before any other work; the estimate is sampled rows / fraction.
    """
    raw = Sel.sample_fraction(tables.offense_reports(spark, data_dir), fraction, seed, key="offense_id")
    sampled = C.clean_incidents(raw)
    return sampled.groupBy(S.CATEGORY).agg(
        F.round(F.count(F.lit(1)) / F.lit(float(fraction))).cast("bigint").alias("estimated_count")
    )


# --- each report's result stated in SQL (DuckDB dialect), checked by the tests ---

_NUMERIC_INTS = [
    "offense_code", "offense_code_extension", "district_id", "precinct_id", "is_crime", "is_traffic", "victim_count",
]
_NUMERIC_DOUBLES = ["geo_x", "geo_y", "geo_lon", "geo_lat"]

ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM offense_reports"
MISSING_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS {c}" if c in _NUMERIC_DOUBLES
    else f"count(*) FILTER (WHERE {c} IS NULL) AS {c}"
    for c in RAW_COLUMNS_SQL.split(", ")
) + " FROM offense_reports"
SCHEMA_PROFILE_SQL = (
    "SELECT CAST(row_number() OVER () AS INTEGER) AS ordinal, lower(column_name) AS column_name, "
    "CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' "
    "WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type "
    "FROM (DESCRIBE offense_reports)"
)
IMPUTE_MEAN_SQL = (
    "WITH m AS (SELECT "
    + ", ".join(
        [f"avg({c}) AS {c}" for c in _NUMERIC_INTS]
        + [f"avg(CASE WHEN NOT isnan({c}) THEN {c} END) AS {c}" for c in _NUMERIC_DOUBLES]
    )
    + " FROM offense_reports) SELECT "
    + ", ".join(
        f"coalesce(r.{c}, CAST(trunc(m.{c}) AS INTEGER)) AS {c}" if c in _NUMERIC_INTS
        else f"CASE WHEN r.{c} IS NULL OR isnan(r.{c}) THEN m.{c} ELSE r.{c} END AS {c}" if c in _NUMERIC_DOUBLES
        else f"r.{c}"
        for c in RAW_COLUMNS_SQL.split(", ")
    )
    + " FROM offense_reports r, m"
)
PARSE_TIMESTAMPS_SQL = (
    "SELECT offense_id, "
    + ", ".join(f"{parse_time_sql(c)} AS {c}" for c in ("first_occurrence_date", "last_occurrence_date", "reported_date"))
    + " FROM offense_reports"
)
DROP_COLUMNS_SQL = (
    "SELECT offense_type_id, offense_category_id, first_occurrence_date, reported_date, geo_x, geo_y, "
    "geo_lon, geo_lat, neighborhood_id, is_crime, is_traffic, victim_count FROM offense_reports"
)
SELECT_NUMERIC_COLUMNS_SQL = (
    "SELECT offense_code, offense_code_extension, geo_x, geo_y, geo_lon, geo_lat, district_id, precinct_id, "
    "is_crime, is_traffic, victim_count FROM offense_reports"
)
FILL_CONSTANT_SQL = "SELECT " + ", ".join(
    "coalesce(neighborhood_id, '1') AS neighborhood_id" if c == "neighborhood_id" else c
    for c in RAW_COLUMNS_SQL.split(", ")
) + " FROM offense_reports"
CLEAN_INCIDENTS_SQL = WITH_CLEANED + "SELECT * FROM cleaned"
_OCCURRED = parse_time_sql("first_occurrence_date")
DATE_PARTS_SQL = (
    f"SELECT offense_id, o AS occurred, CAST(year(o) AS INTEGER) AS year, CAST(month(o) AS INTEGER) AS month, "
    f"CAST(day(o) AS INTEGER) AS day FROM (SELECT offense_id, {_OCCURRED} AS o FROM offense_reports)"
)
PERIOD_LABELS_SQL = (
    f"SELECT offense_id, o AS occurred, CAST(year(o) AS INTEGER) AS year, CAST(month(o) AS INTEGER) AS month, "
    f"CAST(day(o) AS INTEGER) AS day, CAST(o AS DATE) AS date_day, CAST(date_trunc('month', o) AS DATE) AS date_month, "
    f"strftime(o, '%Y-%-m') AS month_label, strftime(o, '%Y') AS year_label "
    f"FROM (SELECT offense_id, {_OCCURRED} AS o FROM offense_reports)"
)
