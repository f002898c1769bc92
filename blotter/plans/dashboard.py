"""Dashboard reports over the cleaned offense extract.

Each function reads the extract from ``data_dir``, cleans it (one mean-fitting
aggregate, the rest lazy) and returns the report as a lazy DataFrame.  The
charts always cover the whole table; only the map applies filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schema as S
from blotter.operators import aggregates as A
from blotter.operators import cleaning as C
from blotter.operators import profiling as P
from blotter.operators import selection as Sel
from blotter.plans.sql_fragments import WITH_CLEANED
from blotter.sources import tables


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows of the offense extract (twelve columns, one per raw row)."""
    return C.clean_incidents(tables.offense_reports(spark, data_dir))


# --- lookups -----------------------------------------------------------------


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct offense categories for the category dropdown (NULL is one entry)."""
    return P.distinct_values(cleaned(spark, data_dir), S.CATEGORY)


def distinct_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct neighborhoods for the neighborhood dropdown."""
    return P.distinct_values(cleaned(spark, data_dir), S.AREA)


def max_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest cleaned victim count: the upper end of the victim slider."""
    return P.column_max(cleaned(spark, data_dir), S.VICTIMS, "max_victims")


# --- time series ---------------------------------------------------------------


def incidents_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense rows per calendar day of first occurrence."""
    return A.time_series(cleaned(spark, data_dir), "day", "incidents")


def incidents_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense rows per month of first occurrence, labeled like ``2021-3``."""
    return A.time_series(cleaned(spark, data_dir), "month", "incidents")


def incidents_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense rows per year of first occurrence, labeled like ``2021``."""
    return A.time_series(cleaned(spark, data_dir), "year", "incidents")


def victims_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per calendar day of first occurrence."""
    return A.time_series(cleaned(spark, data_dir), "day", "victims")


def victims_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per month of first occurrence."""
    return A.time_series(cleaned(spark, data_dir), "month", "victims")


def victims_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per year of first occurrence."""
    return A.time_series(cleaned(spark, data_dir), "year", "victims")


# --- breakdowns ----------------------------------------------------------------


def incidents_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense rows per neighborhood, largest first."""
    return A.breakdown(cleaned(spark, data_dir), S.AREA, "incidents")


def incidents_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense rows per category, largest first."""
    return A.breakdown(cleaned(spark, data_dir), S.CATEGORY, "incidents")


def victims_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per neighborhood, largest first."""
    return A.breakdown(cleaned(spark, data_dir), S.AREA, "victims")


def victims_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per category, largest first."""
    return A.breakdown(cleaned(spark, data_dir), S.CATEGORY, "victims")


def incidents_by_offense_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense rows and victims per offense type, largest first."""
    return (
        cleaned(spark, data_dir)
        .groupBy("offense_type_id")
        .agg(F.count(F.lit(1)).alias("offenses"), F.sum(S.VICTIMS).cast("bigint").alias("victims"))
        .orderBy(F.col("offenses").desc(), F.col("offense_type_id").asc())
    )


# --- timelines, distribution, matrix ---------------------------------------------


def incident_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense rows per month and neighborhood, for the animated map."""
    return A.timeline(cleaned(spark, data_dir), S.AREA, "incidents")


def victim_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per month and neighborhood, for the animated map."""
    return A.timeline(cleaned(spark, data_dir), S.AREA, "victims")


def victim_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many offense rows have each victim count, commonest first."""
    return A.value_counts(cleaned(spark, data_dir), S.VICTIMS, "num_victims", "num_crimes")


def category_neighborhood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense rows per observed (category, neighborhood) pair."""
    return A.pair_counts(cleaned(spark, data_dir), S.CATEGORY, S.AREA, "count_crimes")


def category_neighborhood_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-by-neighborhood matrix: a column per neighborhood, empty cells 0."""
    return A.crosstab(cleaned(spark, data_dir), S.CATEGORY, S.AREA)


# --- map -----------------------------------------------------------------------


def map_points(
    spark: SparkSession,
    data_dir: str,
    neighborhood: str | None = Sel.ALL,
    category: str | None = Sel.ALL,
    min_victims: int | None = 0,
) -> DataFrame:
    """The map request: filter, thin by the table-size tier, keep five columns."""
    return Sel.map_points(cleaned(spark, data_dir), neighborhood, category, min_victims)


def filter_incidents(
    spark: SparkSession,
    data_dir: str,
    neighborhood: str | None = Sel.ALL,
    category: str | None = Sel.ALL,
    min_victims: int | None = 0,
) -> DataFrame:
    """The map's three filters without sampling, five columns."""
    raw = tables.offense_reports(spark, data_dir)
    df = C.clean_incidents(raw, rows=Sel.raw_filter(neighborhood, min_victims))
    df = Sel.filter_incidents(df, neighborhood, category, min_victims)
    return df.select(*Sel.MAP_COLUMNS)


def filter_neighborhood(spark: SparkSession, data_dir: str, neighborhood: str = "union-yards") -> DataFrame:
    """Cleaned offenses of one neighborhood (exact match)."""
    return filter_incidents(spark, data_dir, neighborhood, None, None)


def filter_category(spark: SparkSession, data_dir: str, category: str = "road-collision") -> DataFrame:
    """Cleaned offenses of one category (exact match)."""
    return filter_incidents(spark, data_dir, None, category, None)


def filter_min_victims(spark: SparkSession, data_dir: str, min_victims: int = 2) -> DataFrame:
    """Cleaned offenses with at least ``min_victims`` victims."""
    return filter_incidents(spark, data_dir, None, None, min_victims)


def filter_combined(
    spark: SparkSession,
    data_dir: str,
    neighborhood: str = "union-yards",
    category: str = "road-collision",
    min_victims: int = 2,
) -> DataFrame:
    """All three map filters at once."""
    return filter_incidents(spark, data_dir, neighborhood, category, min_victims)


# --- each report's result stated in SQL (DuckDB dialect), checked by the tests ---

DISTINCT_CATEGORIES_SQL = WITH_CLEANED + "SELECT DISTINCT offense_category_id FROM cleaned"
DISTINCT_NEIGHBORHOODS_SQL = WITH_CLEANED + "SELECT DISTINCT neighborhood_id FROM cleaned"
MAX_VICTIMS_SQL = WITH_CLEANED + "SELECT max(victim_count) AS max_victims FROM cleaned"
INCIDENTS_BY_DAY_SQL = (
    WITH_CLEANED + "SELECT CAST(first_occurrence_date AS DATE) AS date, count(*) AS count FROM cleaned GROUP BY 1"
)
VICTIMS_BY_DAY_SQL = (
    WITH_CLEANED
    + "SELECT CAST(first_occurrence_date AS DATE) AS date, CAST(sum(victim_count) AS BIGINT) AS count FROM cleaned GROUP BY 1"
)
INCIDENTS_BY_MONTH_SQL = (
    WITH_CLEANED
    + "SELECT strftime(first_occurrence_date, '%Y-%-m') AS date, count(*) AS count FROM cleaned GROUP BY 1"
)
VICTIMS_BY_MONTH_SQL = (
    WITH_CLEANED
    + "SELECT strftime(first_occurrence_date, '%Y-%-m') AS date, CAST(sum(victim_count) AS BIGINT) AS count FROM cleaned GROUP BY 1"
)
INCIDENTS_BY_YEAR_SQL = (
    WITH_CLEANED + "SELECT strftime(first_occurrence_date, '%Y') AS date, count(*) AS count FROM cleaned GROUP BY 1"
)
VICTIMS_BY_YEAR_SQL = (
    WITH_CLEANED
    + "SELECT strftime(first_occurrence_date, '%Y') AS date, CAST(sum(victim_count) AS BIGINT) AS count FROM cleaned GROUP BY 1"
)
INCIDENTS_BY_NEIGHBORHOOD_SQL = (
    WITH_CLEANED
    + "SELECT neighborhood_id, count(*) AS count FROM cleaned GROUP BY 1 ORDER BY count DESC, neighborhood_id"
)
INCIDENTS_BY_CATEGORY_SQL = (
    WITH_CLEANED
    + "SELECT offense_category_id, count(*) AS count FROM cleaned GROUP BY 1 ORDER BY count DESC, offense_category_id"
)
VICTIMS_BY_NEIGHBORHOOD_SQL = (
    WITH_CLEANED
    + "SELECT neighborhood_id, CAST(sum(victim_count) AS BIGINT) AS count FROM cleaned GROUP BY 1 ORDER BY count DESC, neighborhood_id"
)
VICTIMS_BY_CATEGORY_SQL = (
    WITH_CLEANED
    + "SELECT offense_category_id, CAST(sum(victim_count) AS BIGINT) AS count FROM cleaned GROUP BY 1 ORDER BY count DESC, offense_category_id"
)
INCIDENTS_BY_OFFENSE_TYPE_SQL = (
    WITH_CLEANED
    + "SELECT offense_type_id, count(*) AS offenses, CAST(sum(victim_count) AS BIGINT) AS victims "
    "FROM cleaned GROUP BY 1 ORDER BY offenses DESC, offense_type_id"
)
INCIDENT_TIMELINE_SQL = (
    WITH_CLEANED
    + "SELECT neighborhood_id, count(*) AS count_crimes, CAST(date_trunc('month', first_occurrence_date) AS DATE) AS date_month "
    "FROM cleaned GROUP BY 1, 3 ORDER BY date_month, neighborhood_id"
)
VICTIM_TIMELINE_SQL = (
    WITH_CLEANED
    + "SELECT neighborhood_id, CAST(sum(victim_count) AS BIGINT) AS count_crimes, "
    "CAST(date_trunc('month', first_occurrence_date) AS DATE) AS date_month "
    "FROM cleaned GROUP BY 1, 3 ORDER BY neighborhood_id, date_month"
)
VICTIM_COUNT_DISTRIBUTION_SQL = (
    WITH_CLEANED
    + "SELECT victim_count AS num_victims, count(*) AS num_crimes FROM cleaned GROUP BY 1 ORDER BY num_crimes DESC, num_victims"
)
CATEGORY_NEIGHBORHOOD_COUNTS_SQL = (
    WITH_CLEANED
    + "SELECT offense_category_id, neighborhood_id, count(*) AS count_crimes FROM cleaned GROUP BY 1, 2"
)
_MAP_COLUMNS_SQL = "offense_category_id, geo_lon, geo_lat, neighborhood_id, victim_count"
FILTER_INCIDENTS_SQL = WITH_CLEANED + f"SELECT {_MAP_COLUMNS_SQL} FROM cleaned WHERE victim_count >= 0"
FILTER_NEIGHBORHOOD_SQL = WITH_CLEANED + f"SELECT {_MAP_COLUMNS_SQL} FROM cleaned WHERE neighborhood_id = 'union-yards'"
FILTER_CATEGORY_SQL = WITH_CLEANED + f"SELECT {_MAP_COLUMNS_SQL} FROM cleaned WHERE offense_category_id = 'road-collision'"
FILTER_MIN_VICTIMS_SQL = WITH_CLEANED + f"SELECT {_MAP_COLUMNS_SQL} FROM cleaned WHERE victim_count >= 2"
FILTER_COMBINED_SQL = (
    WITH_CLEANED
    + f"SELECT {_MAP_COLUMNS_SQL} FROM cleaned WHERE neighborhood_id = 'union-yards' "
    "AND offense_category_id = 'road-collision' AND victim_count >= 2"
)
