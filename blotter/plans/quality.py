"""Data-quality reports and the ingest job for the raw offense extract."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schema as S
from blotter.operators import validation as V
from blotter.operators.recovery import recover_quarantined, store_ingest
from blotter.plans.sql_fragments import CLASSIFIED_CTE, FLAGGED_CTE, OFFENSES_CTE, RAW_COLUMNS_SQL, WITH_OFFENSES
from blotter.session import ensure_checkpoint_dir, new_scratch_path
from blotter.sources import tables


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        tables.offense_reports(spark, data_dir),
        tables.offense_codes(spark, data_dir),
        tables.neighborhoods(spark, data_dir),
    )


def offense_table(spark: SparkSession, data_dir: str, in_ranges: bool = False) -> DataFrame:
    """The ingested offense table (one row per valid, unconflicted offense), lazily; ``in_ranges`` of ids if it is to be stored."""
    return V.offense_table(*_inputs(spark, data_dir), in_ranges)


def validate_offense_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows breaking each validation rule (all five rules listed)."""
    return V.validation_counts(*_inputs(spark, data_dir))


def quarantine_offense_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows set aside by ingest, with their reasons."""
    return V.quarantine_table(*_inputs(spark, data_dir))


def dedupe_offense_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract without exact repeat rows."""
    return V.dedupe(tables.offense_reports(spark, data_dir))


def conflicting_offense_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense ids exported with different content, and which columns differ."""
    return V.conflicting_rows(tables.offense_reports(spark, data_dir))


def check_offense_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw offense code pairs, types and categories that disagree with the lookup."""
    raw, codes, _ = _inputs(spark, data_dir)
    return V.code_problems(raw, codes)


def unknown_neighborhood_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw neighborhood values outside the lookup, with their likely slug."""
    raw, _, nbhd = _inputs(spark, data_dir)
    return V.unknown_neighborhoods(raw, nbhd)


def enrich_with_offense_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with the lookup's type and category names."""
    raw, codes, _ = _inputs(spark, data_dir)
    return V.enrich_with_codes(raw, codes)


def geo_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with NaN, (0, 0) or half-missing coordinates."""
    return V.geo_outliers(tables.offense_reports(spark, data_dir))


@dataclass(frozen=True)
class IngestReport:
    offenses_path: str
    quarantine_path: str
    rows_read: int
    offenses_loaded: int
    rows_quarantined: int


def run_ingest(
    raw: DataFrame, codes: DataFrame, neighborhoods: DataFrame, offenses_path: str, quarantine_path: str
) -> IngestReport:
    """Write the offense table (partitioned by year and month) and the quarantine.

    The classified rows are checkpointed once so both tables come from a
    single shuffle of the extract; both writes replace earlier output, so a
    re-run on the same input gives the same tables.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    classified = V.classify(raw, codes, neighborhoods).checkpoint()
    counts = classified.agg(
        F.sum("copies").alias("read"),
        F.count_if(F.size("reasons") == 0).alias("loaded"),
        F.count_if(F.size("reasons") > 0).alias("quarantined"),
    ).first()
    (
        V.loadable(classified)
        .hint("rebalance", F.col("occurred_year"), F.col("occurred_month"))
        .write.mode("overwrite")
        .partitionBy("occurred_year", "occurred_month")
        .parquet(offenses_path)
    )
    V.quarantine(classified).write.mode("overwrite").parquet(quarantine_path)
    return IngestReport(
        offenses_path,
        quarantine_path,
        int(counts["read"] or 0),
        int(counts["loaded"] or 0),
        int(counts["quarantined"] or 0),
    )


def read_offense_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a written offense table back with its declared schema and column order."""
    return spark.read.schema(S.OFFENSE_SCHEMA).parquet(path).select(*S.OFFENSE_SCHEMA.fieldNames())


def ingest_offense_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job into the shared scratch folder and return the offense table."""
    root = new_scratch_path(spark, "ingest")
    report = run_ingest(*_inputs(spark, data_dir), f"{root}/offenses", f"{root}/quarantine")
    return read_offense_table(spark, report.offenses_path)


def recover_quarantined_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ingested extract, then move misspelled offenses from its quarantine to its offense table."""
    raw, codes, neighborhoods = _inputs(spark, data_dir)
    path = new_scratch_path(spark, "recovery")
    store_ingest(raw, codes, neighborhoods, path)
    return recover_quarantined(spark, path, codes, neighborhoods)


# --- each report's result stated in SQL (DuckDB dialect), checked by the tests ---

_RULES_SQL = ["bad_first_occurrence", "bad_reported_date", "code_mismatch", "unknown_neighborhood", "bad_location"]

VALIDATE_OFFENSE_REPORTS_SQL = (
    "WITH " + FLAGGED_CTE + "\n"
    + " UNION ALL ".join(f"SELECT '{r}' AS rule, count(*) FILTER (WHERE {r}) AS violations FROM flagged" for r in _RULES_SQL)
)
QUARANTINE_OFFENSE_REPORTS_SQL = (
    "WITH " + CLASSIFIED_CTE + "\n"
    + "SELECT " + RAW_COLUMNS_SQL + ", list_filter(["
    + ", ".join(f"CASE WHEN {r} THEN '{r}' END" for r in _RULES_SQL)
    + ", CASE WHEN versions > 1 THEN 'conflicting_versions' END], lambda x: x IS NOT NULL) AS reasons "
    + "FROM classified WHERE versions > 1 OR " + " OR ".join(_RULES_SQL)
)
INGEST_OFFENSE_REPORTS_SQL = WITH_OFFENSES + "SELECT * FROM offenses"


def _slug_sql(column: str) -> str:
    return f"regexp_replace(lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')), '\\s+', '-', 'g')"


_MENDED_SQL = {
    "neighborhood_id": "CASE WHEN r.neighborhood_id NOT IN (SELECT neighborhood_id FROM neighborhoods) AND "
    + _slug_sql("r.neighborhood_id") + " IN (SELECT neighborhood_id FROM neighborhoods) THEN "
    + _slug_sql("r.neighborhood_id") + " ELSE r.neighborhood_id END AS neighborhood_id",
    "offense_category_id": "CASE WHEN c.offense_type_id = r.offense_type_id AND (r.offense_category_id IS NULL OR "
    + _slug_sql("r.offense_category_id") + " = c.offense_category_id) THEN c.offense_category_id ELSE r.offense_category_id END AS offense_category_id",
}
RECOVER_QUARANTINED_OFFENSES_SQL = (
    "WITH mended AS (SELECT " + ", ".join(_MENDED_SQL.get(c, f"r.{c}") for c in RAW_COLUMNS_SQL.split(", "))
    + " FROM offense_reports r LEFT JOIN offense_codes c ON r.offense_code = c.offense_code "
    "AND r.offense_code_extension = c.offense_code_extension),\n"
    + OFFENSES_CTE.replace("FROM offense_reports", "FROM mended")
    + "\nSELECT * FROM offenses WHERE offense_id NOT IN (SELECT offense_id FROM (" + WITH_OFFENSES + "SELECT * FROM offenses))"
)
DEDUPE_OFFENSE_REPORTS_SQL = "SELECT DISTINCT * FROM offense_reports"
_OTHER = [c for c in RAW_COLUMNS_SQL.split(", ") if c != "offense_id"]
CONFLICTING_OFFENSE_ROWS_SQL = (
    "WITH v AS (SELECT offense_id, count(*) AS versions FROM (SELECT DISTINCT * FROM offense_reports) "
    "GROUP BY 1 HAVING count(*) > 1) "
    "SELECT r.offense_id, any_value(v.versions) AS versions, count(*) AS rows, list_filter(["
    + ", ".join(
        f"CASE WHEN count(DISTINCT r.{c}) + CASE WHEN count(*) FILTER (WHERE r.{c} IS NULL) > 0 THEN 1 ELSE 0 END > 1 "
        f"THEN '{c}' END"
        for c in _OTHER
    )
    + "], lambda x: x IS NOT NULL) AS changed_columns FROM offense_reports r JOIN v USING (offense_id) GROUP BY r.offense_id"
)
CHECK_OFFENSE_CODES_SQL = (
    "SELECT DISTINCT r.offense_id, r.offense_code, r.offense_code_extension, r.offense_type_id, r.offense_category_id, "
    "CASE WHEN c.offense_code IS NULL THEN 'unknown_code' "
    "WHEN r.offense_type_id IS DISTINCT FROM c.offense_type_id THEN 'type_mismatch' "
    "ELSE 'category_mismatch' END AS problem "
    "FROM offense_reports r LEFT JOIN offense_codes c "
    "ON r.offense_code = c.offense_code AND r.offense_code_extension = c.offense_code_extension "
    "WHERE c.offense_code IS NULL OR r.offense_type_id IS DISTINCT FROM c.offense_type_id "
    "OR r.offense_category_id IS DISTINCT FROM c.offense_category_id"
)
UNKNOWN_NEIGHBORHOOD_IDS_SQL = (
    "WITH u AS (SELECT neighborhood_id, count(*) AS rows FROM offense_reports WHERE neighborhood_id IS NOT NULL "
    "AND neighborhood_id NOT IN (SELECT neighborhood_id FROM neighborhoods) GROUP BY 1) "
    "SELECT u.neighborhood_id, u.rows, n.neighborhood_id AS matches FROM u LEFT JOIN neighborhoods n "
    "ON regexp_replace(lower(regexp_replace(u.neighborhood_id, '^\\s+|\\s+$', '', 'g')), '\\s+', '-', 'g') = n.neighborhood_id"
)
ENRICH_WITH_OFFENSE_CODES_SQL = (
    "SELECT r.offense_id, r.offense_code, r.offense_code_extension, c.offense_type_name, "
    "c.offense_category_id AS lookup_category_id, c.offense_category_name FROM offense_reports r "
    "LEFT JOIN offense_codes c ON r.offense_code = c.offense_code AND r.offense_code_extension = c.offense_code_extension"
)
GEO_OUTLIERS_SQL = (
    "SELECT DISTINCT offense_id, geo_lon, geo_lat, problem FROM (SELECT offense_id, geo_lon, geo_lat, "
    "CASE WHEN coalesce(isnan(geo_lon), false) OR coalesce(isnan(geo_lat), false) THEN 'nan' "
    "WHEN geo_lon = 0.0 AND geo_lat = 0.0 THEN 'zero' "
    "WHEN (geo_lon IS NULL) <> (geo_lat IS NULL) THEN 'partial' END AS problem FROM offense_reports) "
    "WHERE problem IS NOT NULL"
)
