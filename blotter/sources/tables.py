"""Readers for the extract's Parquet tables.

Each reader applies the table's explicit schema, so a type drift in the
files fails at read time instead of deep inside a query, and Catalyst still
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter import schema as S

_SCHEMAS = {
    "offense_reports": S.RAW_SCHEMA,
    "offense_revisions": S.REVISION_SCHEMA,
    "offense_codes": S.OFFENSE_CODES_SCHEMA,
    "neighborhoods": S.NEIGHBORHOODS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its known schema when there is one."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def offense_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw offense extract: one row per exported offense row, repeats included."""
    return read_table(spark, data_dir, "offense_reports")


def offense_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract's change feed (insert, update, delete with full images)."""
    return read_table(spark, data_dir, "offense_revisions")


def offense_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense type lookup keyed by (offense_code, offense_code_extension)."""
    return read_table(spark, data_dir, "offense_codes")


def neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighborhood lookup keyed by neighborhood_id."""
    return read_table(spark, data_dir, "neighborhoods")
