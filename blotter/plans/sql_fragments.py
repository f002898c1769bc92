"""Shared SQL text for the SQL statements kept beside each report.

The statements restate, in plain SQL over the tables
``offense_reports``, ``offense_revisions``, ``offense_codes`` and
``neighborhoods``, what each report returns.  Tests run them on DuckDB and
compare the results with the Spark reports.  This module holds the pieces
several of them share: the strict time parser, the cleaned rows and the
ingested offense table.
"""

from __future__ import annotations

_TIME_REGEX = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AP]M"


def parse_time_sql(col: str) -> str:
    """SQL expression parsing ``M/d/yyyy h:mm:ss AM`` text strictly (NULL when bad)."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '{_TIME_REGEX}') "
        f"THEN try_strptime({col}, '%m/%d/%Y %I:%M:%S %p') END)"
    )


_DOUBLES = ["geo_x", "geo_y", "geo_lon", "geo_lat"]
_INTS = ["is_crime", "is_traffic", "victim_count"]

# The cleaned rows: twelve columns, means imputed, neighborhood filled, times parsed.
CLEANED_CTE = (
    "_means AS (SELECT "
    + ", ".join([f"avg(CASE WHEN NOT isnan({c}) THEN {c} END) AS {c}" for c in _DOUBLES] + [f"avg({c}) AS {c}" for c in _INTS])
    + " FROM offense_reports),\n"
    + "cleaned AS (SELECT r.offense_type_id, r.offense_category_id, "
    + parse_time_sql("r.first_occurrence_date")
    + " AS first_occurrence_date, "
    + parse_time_sql("r.reported_date")
    + " AS reported_date, "
    + ", ".join([f"CASE WHEN r.{c} IS NULL OR isnan(r.{c}) THEN m.{c} ELSE r.{c} END AS {c}" for c in _DOUBLES])
    + ", coalesce(r.neighborhood_id, '1') AS neighborhood_id, "
    + ", ".join([f"coalesce(r.{c}, CAST(trunc(m.{c}) AS INTEGER)) AS {c}" for c in _INTS])
    + " FROM offense_reports r, _means m)"
)

WITH_CLEANED = "WITH " + CLEANED_CTE + "\n"

_RAW = [
    "incident_id", "offense_id", "offense_code", "offense_code_extension", "offense_type_id",
    "offense_category_id", "first_occurrence_date", "last_occurrence_date", "reported_date",
    "incident_address", "geo_x", "geo_y", "geo_lon", "geo_lat", "district_id", "precinct_id",
    "neighborhood_id", "is_crime", "is_traffic", "victim_count",
]
RAW_COLUMNS_SQL = ", ".join(_RAW)

# Per-rule flags of a raw row (lookups joined by code pair and neighborhood slug).
FLAGGED_CTE = (
    "flagged AS (SELECT r.*, "
    + parse_time_sql("r.first_occurrence_date")
    + " IS NULL AS bad_first_occurrence, "
    + parse_time_sql("r.reported_date")
    + " IS NULL AS bad_reported_date, "
    "(c.offense_code IS NULL OR r.offense_type_id IS DISTINCT FROM c.offense_type_id "
    "OR r.offense_category_id IS DISTINCT FROM c.offense_category_id) AS code_mismatch, "
    "(r.neighborhood_id IS NOT NULL AND n.neighborhood_id IS NULL) AS unknown_neighborhood, "
    "(coalesce(isnan(r.geo_lon), false) OR coalesce(isnan(r.geo_lat), false) "
    "OR coalesce(r.geo_lon = 0.0 AND r.geo_lat = 0.0, false)) AS bad_location "
    "FROM offense_reports r "
    "LEFT JOIN offense_codes c ON r.offense_code = c.offense_code AND r.offense_code_extension = c.offense_code_extension "
    "LEFT JOIN neighborhoods n ON r.neighborhood_id = n.neighborhood_id)"
)

# Distinct raw rows with their flags and the number of distinct versions per offense.
CLASSIFIED_CTE = (
    FLAGGED_CTE
    + ",\nversions AS (SELECT DISTINCT * FROM flagged),\n"
    + "classified AS (SELECT *, count(*) OVER (PARTITION BY offense_id) AS versions FROM versions)"
)

_PARSED = ", ".join(
    parse_time_sql(c) + f" AS {c}" if c in ("first_occurrence_date", "last_occurrence_date", "reported_date") else c
    for c in _RAW
)

# The ingested offense table: one row per offense id whose rows agree and break no rule.
OFFENSES_CTE = (
    CLASSIFIED_CTE
    + ",\noffenses AS (SELECT "
    + _PARSED
    + ", CAST(year("
    + parse_time_sql("first_occurrence_date")
    + ") AS INTEGER) AS occurred_year, CAST(month("
    + parse_time_sql("first_occurrence_date")
    + ") AS INTEGER) AS occurred_month FROM classified WHERE versions = 1 AND NOT (bad_first_occurrence "
    "OR bad_reported_date OR code_mismatch OR unknown_neighborhood OR bad_location))"
)

WITH_OFFENSES = "WITH " + OFFENSES_CTE + "\n"

PARSED_REVISION_COLUMNS_SQL = _PARSED
