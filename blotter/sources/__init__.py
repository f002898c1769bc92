"""Sources and sinks: Parquet table readers, CSV reader and single-file CSV writer."""

from blotter.sources.csv import read_csv, write_csv
from blotter.sources.tables import (
    neighborhoods,
    offense_codes,
    offense_reports,
    offense_revisions,
    read_table,
    table_path,
)

__all__ = [
    "neighborhoods",
    "offense_codes",
    "offense_reports",
    "offense_revisions",
    "read_csv",
    "read_table",
    "table_path",
    "write_csv",
]
