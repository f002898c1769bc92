"""Analytical reports over the cleaned rows or the ingested offense table.

Reports on *cleaned rows* count every exported row (repeats included), like
the dashboard.  Reports on the *offense table* count each valid offense once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schema as S
from blotter.operators import forecast as FC
from blotter.operators import incidents as I
from blotter.operators import near_repeats as NR
from blotter.operators import spatial as G
from blotter.operators import temporal as T
from blotter.operators.knox import knox_table
from blotter.operators.victims import estimate_victims
from blotter.plans.dashboard import cleaned
from blotter.plans.quality import offense_table
from blotter.plans.sql_fragments import WITH_CLEANED, WITH_OFFENSES
from blotter.sources import tables

# --- over cleaned rows -------------------------------------------------------


def daily_series_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date from first to last occurrence with rows and victims, zero-filled."""
    return T.gap_filled_daily(cleaned(spark, data_dir))


def daily_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose count exceeds the trailing 28-day mean by three standard deviations."""
    return T.daily_anomalies(cleaned(spark, data_dir))


def rolling_28_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 28-day rows per neighborhood for each active day."""
    return T.rolling_counts(cleaned(spark, data_dir), S.AREA, 28)


def cumulative_incidents_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date running total of rows per day of occurrence."""
    return T.year_to_date(cleaned(spark, data_dir))


def monthly_change_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change in rows per neighborhood."""
    return T.monthly_change(cleaned(spark, data_dir), S.AREA)


def year_over_year_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rows per category with the change from the previous year in percent."""
    return T.year_over_year(cleaned(spark, data_dir), S.CATEGORY)


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per weekday and hour of occurrence, all 168 cells."""
    return T.hour_weekday(cleaned(spark, data_dir))


def crime_traffic_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows split into crime and traffic flags."""
    return T.crime_traffic_by_month(cleaned(spark, data_dir))


def category_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of a year's rows."""
    return T.category_share_by_year(cleaned(spark, data_dir))


def incidents_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and victims per police district via the neighborhood lookup."""
    return I.by_district(cleaned(spark, data_dir), tables.neighborhoods(spark, data_dir))


def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and victims for every grouping of category, neighborhood and year."""
    return I.incident_cube(cleaned(spark, data_dir))


def top_neighborhoods_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five neighborhoods with the most rows in each category."""
    return I.top_per_group(cleaned(spark, data_dir), S.CATEGORY, S.AREA, 5)


def monthly_count_forecast(spark: SparkSession, data_dir: str, horizon: int = 3, history: int | None = None) -> DataFrame:
    """Next months' offense rows per neighborhood from a linear trend over all months."""
    return FC.monthly_trend_forecast(cleaned(spark, data_dir), S.AREA, horizon, history)


# --- over the ingested offense table -------------------------------------------


def reporting_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offenses per month of occurrence and month of report."""
    return T.reporting_triangle(offense_table(spark, data_dir))


def late_reports_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report month, offenses reported more than 30 days after they began."""
    return T.late_reports_by_month(offense_table(spark, data_dir), 30)


def report_delay_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting delay per category: mean, max, share within a day, negatives."""
    return T.report_delay_by_category(offense_table(spark, data_dir))


def approx_report_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delay percentiles (50, 90, 99) per category."""
    return T.report_delay_quantiles(offense_table(spark, data_dir))


def offenses_per_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of offenses per incident."""
    return I.offenses_per_incident(offense_table(spark, data_dir))


def co_occurring_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per pair of categories occurring together."""
    return I.co_occurring_categories(offense_table(spark, data_dir))


def repeat_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses with three or more offenses in one month."""
    return I.repeat_addresses(offense_table(spark, data_dir), 3)


def neighborhood_incident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly offenses per 1,000 residents per neighborhood."""
    return I.incident_rates(offense_table(spark, data_dir), tables.neighborhoods(spark, data_dir))


def victimization_rates_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offenses and victims per 1,000 residents per police district and year."""
    return I.district_rates(offense_table(spark, data_dir), tables.neighborhoods(spark, data_dir))


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offenses and victims per 0.01-degree cell."""
    return G.grid_density(offense_table(spark, data_dir), "0.01")


def hotspot_cells_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten densest 0.01-degree cells of each year."""
    return G.top_cells_per_year(offense_table(spark, data_dir), 10, "0.01")


def hotspot_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each year's densest cells have stayed among the ten densest."""
    return G.hotspot_persistence(G.top_cells_per_year(offense_table(spark, data_dir), 10, "0.01"))


def neighborhood_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean location of each neighborhood's located offenses."""
    return G.centroids(offense_table(spark, data_dir), S.AREA)


def assign_missing_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest neighborhood centroid for located offenses without a neighborhood."""
    return G.assign_nearest_centroid(offense_table(spark, data_dir), S.AREA)


def hotspot_kmeans(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """k spatial hotspots of located offenses (a fixed point of k-means)."""
    return G.kmeans_hotspots(offense_table(spark, data_dir), k=k)


def near_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per located offense, other offenses within 328 ft and 48 h (different incidents)."""
    return NR.near_repeat_counts(offense_table(spark, data_dir))


def estimate_missing_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected victims of offenses without a victim count; every fifth incident is held out to test them."""
    return estimate_victims(offense_table(spark, data_dir), held_out=F.col("incident_id") % 5 == 0)


def nowcast_monthly_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offenses to expect for each month once late reports are in."""
    return FC.nowcast_months(offense_table(spark, data_dir))


def knox_near_repeat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and expected pairs of offenses per distance and time band (Knox test)."""
    return knox_table(offense_table(spark, data_dir))


def near_repeat_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of near repeats: connected components with their smallest offense id."""
    return NR.near_repeat_chains(offense_table(spark, data_dir))


# --- over the raw extract ---------------------------------------------------------


def approx_distinct_addresses(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct addresses per raw neighborhood value (HLL sketch per group)."""
    raw = tables.offense_reports(spark, data_dir)
    # The sketch skips empty text, so it takes a hash of the address; NULL stays out.
    address = F.when(F.col("incident_address").isNotNull(), F.xxhash64("incident_address"))
    return raw.groupBy(S.AREA).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(address, lg_k)).cast("bigint").alias("approx_addresses")
    )


def approx_top_addresses(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Addresses holding at least ``share`` of the located raw rows, with their counts.

    Counts are exact: per-address partial aggregation keeps the hot addresses
    small before the shuffle, and the threshold needs only one global count.
    """
    raw = tables.offense_reports(spark, data_dir).where(F.col("incident_address").isNotNull())
    counts = raw.groupBy("incident_address").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = raw.count()
    return counts.where(F.col("approx_rows") >= F.lit(share * total))


# --- each report's result stated in SQL (DuckDB dialect), checked by the tests ---

_DAILY = (
    "daily AS (SELECT CAST(first_occurrence_date AS DATE) AS date, count(*) AS offenses, "
    "CAST(sum(victim_count) AS BIGINT) AS victims FROM cleaned WHERE first_occurrence_date IS NOT NULL GROUP BY 1), "
    "filled AS (SELECT CAST(d AS DATE) AS date, coalesce(daily.offenses, 0) AS offenses, "
    "CAST(coalesce(daily.victims, 0) AS BIGINT) AS victims FROM (SELECT unnest(generate_series("
    "(SELECT min(date) FROM daily), (SELECT max(date) FROM daily), INTERVAL 1 DAY)) AS d) g "
    "LEFT JOIN daily ON CAST(g.d AS DATE) = daily.date)"
)
DAILY_SERIES_GAP_FILLED_SQL = WITH_CLEANED + ", " + _DAILY + " SELECT * FROM filled"
DAILY_COUNT_ANOMALIES_SQL = (
    WITH_CLEANED + ", " + _DAILY + ", w AS (SELECT date, offenses, "
    "avg(offenses) OVER t AS trailing_mean, stddev_pop(offenses) OVER t AS trailing_sd, count(*) OVER t AS n "
    "FROM filled WINDOW t AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)) "
    "SELECT date, offenses, trailing_mean, trailing_sd FROM w WHERE n = 28 AND offenses > trailing_mean + 3 * trailing_sd"
)
ROLLING_28_DAY_COUNTS_SQL = (
    WITH_CLEANED + "SELECT neighborhood_id, date, offenses_day, CAST(sum(offenses_day) OVER (PARTITION BY neighborhood_id "
    "ORDER BY date RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS offenses_28d FROM ("
    "SELECT neighborhood_id, CAST(first_occurrence_date AS DATE) AS date, count(*) AS offenses_day FROM cleaned "
    "WHERE first_occurrence_date IS NOT NULL GROUP BY 1, 2)"
)
CUMULATIVE_INCIDENTS_BY_YEAR_SQL = (
    WITH_CLEANED + "SELECT date, offenses, CAST(sum(offenses) OVER (PARTITION BY year(date) ORDER BY date) AS BIGINT) "
    "AS year_to_date FROM (SELECT CAST(first_occurrence_date AS DATE) AS date, count(*) AS offenses FROM cleaned "
    "WHERE first_occurrence_date IS NOT NULL GROUP BY 1)"
)
MONTHLY_CHANGE_BY_NEIGHBORHOOD_SQL = (
    WITH_CLEANED + ", m AS (SELECT neighborhood_id, CAST(date_trunc('month', first_occurrence_date) AS DATE) AS date_month, "
    "count(*) AS offenses FROM cleaned WHERE first_occurrence_date IS NOT NULL GROUP BY 1, 2) "
    "SELECT a.neighborhood_id, a.date_month, a.offenses, coalesce(b.offenses, 0) AS prev_offenses, "
    "a.offenses - coalesce(b.offenses, 0) AS change FROM m a LEFT JOIN m b ON a.neighborhood_id = b.neighborhood_id "
    "AND b.date_month = CAST(a.date_month - INTERVAL 1 MONTH AS DATE)"
)
YEAR_OVER_YEAR_BY_CATEGORY_SQL = (
    WITH_CLEANED + ", y AS (SELECT offense_category_id, CAST(year(first_occurrence_date) AS INTEGER) AS year, "
    "count(*) AS offenses FROM cleaned WHERE first_occurrence_date IS NOT NULL GROUP BY 1, 2) "
    "SELECT a.offense_category_id, a.year, a.offenses, coalesce(b.offenses, 0) AS prev_offenses, "
    "CASE WHEN coalesce(b.offenses, 0) = 0 THEN NULL ELSE 100.0 * (a.offenses - b.offenses) / b.offenses END AS pct_change "
    "FROM y a LEFT JOIN y b ON a.offense_category_id IS NOT DISTINCT FROM b.offense_category_id AND b.year = a.year - 1"
)
HOUR_WEEKDAY_PROFILE_SQL = (
    WITH_CLEANED + "SELECT CAST(g.w AS INTEGER) AS weekday, CAST(h.h AS INTEGER) AS hour, count(c.first_occurrence_date) AS offenses "
    "FROM range(1, 8) g(w) CROSS JOIN range(0, 24) h(h) LEFT JOIN cleaned c ON isodow(c.first_occurrence_date) = g.w "
    "AND hour(c.first_occurrence_date) = h.h GROUP BY 1, 2"
)
CRIME_TRAFFIC_BY_MONTH_SQL = (
    WITH_CLEANED + "SELECT CAST(date_trunc('month', first_occurrence_date) AS DATE) AS date_month, count(*) AS total, "
    "count(*) FILTER (WHERE is_crime = 1) AS crimes, count(*) FILTER (WHERE is_traffic = 1) AS traffic FROM cleaned GROUP BY 1"
)
CATEGORY_SHARE_BY_YEAR_SQL = (
    WITH_CLEANED + "SELECT year, offense_category_id, offenses, offenses / sum(offenses) OVER (PARTITION BY year) AS share "
    "FROM (SELECT CAST(year(first_occurrence_date) AS INTEGER) AS year, offense_category_id, count(*) AS offenses "
    "FROM cleaned WHERE first_occurrence_date IS NOT NULL GROUP BY 1, 2)"
)
INCIDENTS_BY_DISTRICT_SQL = (
    WITH_CLEANED + "SELECT n.district_id, count(*) AS offenses, CAST(sum(c.victim_count) AS BIGINT) AS victims "
    "FROM cleaned c LEFT JOIN neighborhoods n ON c.neighborhood_id = n.neighborhood_id GROUP BY 1"
)
INCIDENT_CUBE_SQL = (
    WITH_CLEANED + "SELECT offense_category_id, neighborhood_id, year, "
    "CAST(grouping(offense_category_id, neighborhood_id, year) AS INTEGER) AS grouping_id, count(*) AS offenses, "
    "CAST(sum(victim_count) AS BIGINT) AS victims FROM (SELECT offense_category_id, neighborhood_id, "
    "CAST(year(first_occurrence_date) AS INTEGER) AS year, victim_count FROM cleaned) "
    "GROUP BY CUBE (offense_category_id, neighborhood_id, year)"
)
TOP_NEIGHBORHOODS_PER_CATEGORY_SQL = (
    WITH_CLEANED + "SELECT offense_category_id, rank, neighborhood_id, offenses FROM (SELECT offense_category_id, "
    "neighborhood_id, offenses, CAST(row_number() OVER (PARTITION BY offense_category_id ORDER BY offenses DESC, "
    "neighborhood_id) AS INTEGER) AS rank FROM (SELECT offense_category_id, neighborhood_id, count(*) AS offenses "
    "FROM cleaned GROUP BY 1, 2)) WHERE rank <= 5"
)
REPORTING_TRIANGLE_SQL = (
    WITH_OFFENSES + "SELECT occurred_month, report_month, CAST(date_diff('month', occurred_month, report_month) AS INTEGER) "
    "AS months_later, offenses FROM (SELECT CAST(date_trunc('month', first_occurrence_date) AS DATE) AS occurred_month, "
    "CAST(date_trunc('month', reported_date) AS DATE) AS report_month, count(*) AS offenses FROM offenses GROUP BY 1, 2)"
)
_DELAY = "(epoch(reported_date) - epoch(first_occurrence_date)) / 3600.0"
LATE_REPORTS_BY_MONTH_SQL = (
    WITH_OFFENSES + "SELECT CAST(date_trunc('month', reported_date) AS DATE) AS report_month, count(*) AS reports, "
    f"count(*) FILTER (WHERE {_DELAY} > 720) AS late_reports FROM offenses GROUP BY 1"
)
REPORT_DELAY_BY_CATEGORY_SQL = (
    WITH_OFFENSES + f"SELECT offense_category_id, count(*) AS offenses, avg(d) AS mean_delay_hours, max(d) AS max_delay_hours, "
    "count(*) FILTER (WHERE d >= 0 AND d <= 24) / count(*) AS share_within_24h, count(*) FILTER (WHERE d < 0) AS negative_delays "
    f"FROM (SELECT offense_category_id, {_DELAY} AS d FROM offenses) GROUP BY 1"
)
OFFENSES_PER_INCIDENT_SQL = (
    WITH_OFFENSES + "SELECT CAST(k AS INTEGER) AS offenses_in_incident, count(*) AS incidents FROM "
    "(SELECT incident_id, count(*) AS k FROM offenses GROUP BY 1) GROUP BY 1"
)
CO_OCCURRING_CATEGORIES_SQL = (
    WITH_OFFENSES + ", c AS (SELECT DISTINCT incident_id, offense_category_id AS cat FROM offenses "
    "WHERE offense_category_id IS NOT NULL) SELECT a.cat AS category_a, b.cat AS category_b, count(*) AS incidents "
    "FROM c a JOIN c b ON a.incident_id = b.incident_id AND a.cat < b.cat GROUP BY 1, 2"
)
REPEAT_ADDRESSES_SQL = (
    WITH_OFFENSES + "SELECT incident_address, CAST(date_trunc('month', first_occurrence_date) AS DATE) AS date_month, "
    "count(*) AS offenses FROM offenses WHERE incident_address IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 3"
)
NEIGHBORHOOD_INCIDENT_RATES_SQL = (
    WITH_OFFENSES + "SELECT o.neighborhood_id, o.occurred_year, count(*) AS offenses, "
    "count(*) * 1000.0 / any_value(n.population) AS rate_per_1000 FROM offenses o JOIN neighborhoods n "
    "ON o.neighborhood_id = n.neighborhood_id GROUP BY 1, 2"
)
_CELL = "CAST(floor(CAST({c} AS DECIMAL(24,12)) / 0.01) AS INTEGER)"
GEO_GRID_DENSITY_SQL = (
    WITH_OFFENSES + f"SELECT {_CELL.format(c='geo_lon')} AS cell_x, {_CELL.format(c='geo_lat')} AS cell_y, "
    "count(*) AS offenses, CAST(sum(victim_count) AS BIGINT) AS victims FROM offenses "
    "WHERE geo_lon IS NOT NULL AND geo_lat IS NOT NULL GROUP BY 1, 2"
)
HOTSPOT_CELLS_TOP_SQL = (
    WITH_OFFENSES + "SELECT occurred_year, rank, cell_x, cell_y, offenses FROM (SELECT *, CAST(row_number() OVER "
    "(PARTITION BY occurred_year ORDER BY offenses DESC, cell_x, cell_y) AS INTEGER) AS rank FROM (SELECT occurred_year, "
    f"{_CELL.format(c='geo_lon')} AS cell_x, {_CELL.format(c='geo_lat')} AS cell_y, count(*) AS offenses FROM offenses "
    "WHERE geo_lon IS NOT NULL AND geo_lat IS NOT NULL GROUP BY 1, 2, 3)) WHERE rank <= 10"
)
_CENTROIDS = (
    "centroids AS (SELECT neighborhood_id, count(*) AS located, avg(geo_lon) AS lon, avg(geo_lat) AS lat FROM offenses "
    "WHERE neighborhood_id IS NOT NULL AND geo_lon IS NOT NULL AND geo_lat IS NOT NULL GROUP BY 1)"
)
NEIGHBORHOOD_CENTROIDS_SQL = WITH_OFFENSES + ", " + _CENTROIDS + " SELECT * FROM centroids"
ASSIGN_MISSING_NEIGHBORHOODS_SQL = (
    WITH_OFFENSES + ", " + _CENTROIDS + " SELECT offense_id, neighborhood_id, distance_deg FROM (SELECT o.offense_id, "
    "c.neighborhood_id, sqrt((o.geo_lon - c.lon) ** 2 + (o.geo_lat - c.lat) ** 2) AS distance_deg, row_number() OVER "
    "(PARTITION BY o.offense_id ORDER BY (o.geo_lon - c.lon) ** 2 + (o.geo_lat - c.lat) ** 2, c.neighborhood_id) AS rn "
    "FROM offenses o CROSS JOIN centroids c WHERE o.neighborhood_id IS NULL AND o.geo_lon IS NOT NULL "
    "AND o.geo_lat IS NOT NULL) WHERE rn = 1"
)
NEAR_REPEAT_COUNTS_SQL = (
    WITH_OFFENSES + ", p AS (SELECT offense_id, incident_id, geo_x, geo_y, first_occurrence_date AS t FROM offenses "
    "WHERE geo_x IS NOT NULL AND geo_y IS NOT NULL) SELECT a.offense_id, count(b.offense_id) AS near_repeats FROM p a "
    "LEFT JOIN p b ON a.incident_id <> b.incident_id AND abs(epoch(a.t) - epoch(b.t)) <= 172800 "
    "AND (a.geo_x - b.geo_x) ** 2 + (a.geo_y - b.geo_y) ** 2 <= 328.0 * 328.0 GROUP BY 1"
)
HOTSPOT_PERSISTENCE_SQL = (
    WITH_OFFENSES + ", top AS (SELECT occurred_year, rank, cell_x, cell_y FROM (SELECT *, CAST(row_number() OVER "
    "(PARTITION BY occurred_year ORDER BY offenses DESC, cell_x, cell_y) AS INTEGER) AS rank FROM (SELECT occurred_year, "
    f"{_CELL.format(c='geo_lon')} AS cell_x, {_CELL.format(c='geo_lat')} AS cell_y, count(*) AS offenses FROM offenses "
    "WHERE geo_lon IS NOT NULL AND geo_lat IS NOT NULL GROUP BY 1, 2, 3)) WHERE rank <= 10), "
    "isl AS (SELECT *, occurred_year - row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY occurred_year) AS island "
    "FROM top) SELECT a.occurred_year, a.cell_x, a.cell_y, a.rank, b.rank AS prev_rank, "
    "CAST(row_number() OVER (PARTITION BY a.cell_x, a.cell_y, a.island ORDER BY a.occurred_year) AS INTEGER) AS streak_years "
    "FROM isl a LEFT JOIN top b ON b.cell_x = a.cell_x AND b.cell_y = a.cell_y AND b.occurred_year = a.occurred_year - 1"
)
VICTIMIZATION_RATES_BY_DISTRICT_SQL = (
    WITH_OFFENSES + ", pop AS (SELECT district_id, CAST(sum(population) AS BIGINT) AS population FROM neighborhoods "
    "GROUP BY 1), d AS (SELECT n.district_id, o.occurred_year, count(*) AS offenses, "
    "CAST(sum(o.victim_count) AS BIGINT) AS victims, count(n.population) AS known_offenses, "
    "coalesce(sum(o.victim_count) FILTER (WHERE n.population IS NOT NULL), 0) AS known_victims "
    "FROM offenses o JOIN neighborhoods n ON o.neighborhood_id = n.neighborhood_id GROUP BY 1, 2) "
    "SELECT d.district_id, d.occurred_year, d.offenses, d.victims, p.population, "
    "CASE WHEN p.population > 0 THEN d.known_offenses * 1000.0 / p.population END AS offenses_per_1000, "
    "CASE WHEN p.population > 0 THEN d.known_victims * 1000.0 / p.population END AS victims_per_1000 "
    "FROM d LEFT JOIN pop p ON d.district_id = p.district_id"
)
NOWCAST_MONTHLY_OFFENSES_SQL = (
    WITH_OFFENSES
    + ", o AS (SELECT date_trunc('month', first_occurrence_date) AS m, date_trunc('month', reported_date) AS r "
    "FROM offenses WHERE reported_date >= first_occurrence_date), "
    "b AS (SELECT min(r) AS s, max(r) AS v FROM o), "
    "c AS (SELECT m, datediff('month', m, r) AS delay, datediff('month', m, v) AS age, datediff('month', s, v) AS full_age "
    "FROM o, b WHERE m >= s), "
    "f AS (SELECT k, CASE WHEN count(*) FILTER (WHERE delay <= k) = 0 THEN 1 "
    "ELSE count(*) FILTER (WHERE delay <= k + 1) / count(*) FILTER (WHERE delay <= k) END AS f "
    "FROM c JOIN (SELECT unnest(range(0, (SELECT max(full_age) FROM c))) AS k) ON age > k GROUP BY k) "
    "SELECT CAST(m AS DATE) AS date_month, count(*) AS reported, "
    "count(*) * coalesce((SELECT product(f) FROM f WHERE k >= age), 1) AS expected_total FROM c GROUP BY m, age"
)
