"""File jobs: the cleaning job (raw extract -> one cleaned CSV) and dashboard start-up.

The cleaning job profiles the raw extract (schema, row count and missing
values in one aggregate), cleans it, profiles the filled columns again and
writes the result as a single CSV file with a header into a folder that must
not exist yet.  Dashboard start-up reads that CSV back, parses both time
columns, and stores the views that requests read, the dropdown lookups among them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schema as S
from blotter.operators import cleaning as C
from blotter.operators import profiling as P
from blotter.operators.views import publish_views, read_view
from blotter.plans.sql_fragments import WITH_CLEANED
from blotter.session import new_scratch_path
from blotter.sources import tables
from blotter.sources.csv import read_csv, write_csv


@dataclass(frozen=True)
class CleaningReport:
    """What the cleaning job saw and wrote."""

    schema: list[tuple[int, str, str]]
    row_count: int
    missing_before: dict[str, int]
    missing_after: dict[str, int]
    output_path: str


def run_cleaning_job(raw: DataFrame, output_path: str) -> CleaningReport:
    """Profile, clean and write ``raw`` as one CSV file; fails if ``output_path`` exists."""
    schema = [(i + 1, f.name.lower(), f.dataType.simpleString()) for i, f in enumerate(raw.schema.fields)]
    before = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(P.is_missing(raw, c)).alias(c) for c in raw.columns],
    ).first()
    dropped = C.drop_columns(raw, S.CLEAN_DROPPED)
    means = C.fit_means(dropped, C.select_numeric_columns(dropped))
    filled = C.fill_constant(C.apply_means(dropped, means), S.AREA, S.NEIGHBORHOOD_FILL)
    after = filled.agg(*[F.count_if(P.is_missing(filled, c)).alias(c) for c in filled.columns]).first()
    cleaned = C.parse_timestamps(filled, ["first_occurrence_date", "reported_date"]).select(*S.CLEAN_COLUMNS)
    write_csv(cleaned, output_path, files=1, mode="error")
    return CleaningReport(
        schema=schema,
        row_count=int(before["_rows"]),
        missing_before={c: int(before[c]) for c in raw.columns},
        missing_after={c: int(after[c]) for c in filled.columns},
        output_path=output_path,
    )


def read_cleaned_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned CSV back with the cleaned schema (times parsed by the reader)."""
    return read_csv(spark, path, schema=S.CLEAN_SCHEMA)


def clean_offense_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job into the shared scratch folder and return the written rows."""
    path = new_scratch_path(spark, "cleaned-csv")
    report = run_cleaning_job(tables.offense_reports(spark, data_dir), path)
    return read_cleaned_csv(spark, report.output_path)


def csv_sink_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned rows as a single CSV file into a new folder and read them back."""
    path = new_scratch_path(spark, "csv-sink")
    write_csv(C.clean_incidents(tables.offense_reports(spark, data_dir)), path, files=1, mode="error")
    return read_cleaned_csv(spark, path)


def start_dashboard(cleaned: DataFrame, path: str) -> DataFrame:
    """Store the dashboard's views in ``path`` and return its dropdown lookups, ``lookup, value``.

    The cleaned rows are read once; requests read the stored views by name
    (see :func:`blotter.operators.views.read_view`), and so do the lookups here.
    """
    spark = cleaned.sparkSession
    publish_views(cleaned, path)
    values = lambda view, column: read_view(spark, path, view).select(F.lit(view).alias("lookup"), F.col(column).alias("value"))
    most = read_view(spark, path, "victim_count").agg(F.lit("max_victims").alias("lookup"), F.max("num_victims").cast("string").alias("value"))
    return values("category", S.CATEGORY).unionByName(values("neighborhood", S.AREA)).unionByName(most)


def dashboard_startup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the extract to CSV, read it back, store the views and return the start-up lookups."""
    path = new_scratch_path(spark, "dashboard")
    run_cleaning_job(tables.offense_reports(spark, data_dir), f"{path}/csv")
    return start_dashboard(read_cleaned_csv(spark, f"{path}/csv"), f"{path}/views")


def publish_dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every chart's data for both measures and return all of it."""
    path = new_scratch_path(spark, "views")
    publish_views(C.clean_incidents(tables.offense_reports(spark, data_dir)), path)
    return read_view(spark, path)


# --- the stored views stated in SQL (DuckDB dialect), checked by the tests ---

_KEYS_SQL = {"period": "DATE", "neighborhood_id": "VARCHAR", "offense_category_id": "VARCHAR", "num_victims": "INTEGER"}


def _view_sql(name: str, **keys: str) -> str:
    columns = ", ".join(f"{keys[k]} AS {k}" if k in keys else f"CAST(NULL AS {kind}) AS {k}" for k, kind in _KEYS_SQL.items())
    return f"SELECT '{name}' AS view, {columns}, count(*) AS crimes, sum(victim_count) AS victims FROM cleaned GROUP BY " + ", ".join(keys.values())


def _period_sql(part: str) -> str:
    return f"CAST(date_trunc('{part}', first_occurrence_date) AS DATE)"


PUBLISH_DASHBOARD_VIEWS_SQL = WITH_CLEANED + " UNION ALL ".join(
    [
        *(_view_sql(part, period=_period_sql(part)) for part in ("day", "month", "year")),
        _view_sql("neighborhood", neighborhood_id="neighborhood_id"),
        _view_sql("category", offense_category_id="offense_category_id"),
        _view_sql("timeline", period=_period_sql("month"), neighborhood_id="neighborhood_id"),
        _view_sql("victim_count", num_victims="victim_count"),
        _view_sql("matrix", offense_category_id="offense_category_id", neighborhood_id="neighborhood_id"),
    ]
)
