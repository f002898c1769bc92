"""blotter: incident and offense analytics on Apache Spark.

The library turns a police department's raw offense extract (one row per
offense, text timestamps, dirty keys) and its change feed into clean tables,
dashboard aggregates, data-quality reports, history and spatial-temporal
analyses.  Every operator is a function from Spark DataFrames to a lazy
DataFrame built from Spark's own expressions, so Catalyst prunes columns,
pushes filters into the Parquet scan and plans partial aggregation.

Sub-packages:

* ``sources``   -- reading the tables (Parquet, CSV) and writing CSV.
* ``functions`` -- column expressions: strict time parsing, period labels,
  keyed sampling, grid cells, key normalisation.
* ``operators`` -- DataFrame -> DataFrame operators (cleaning, profiling,
  aggregates, validation, revisions, spatial and temporal analyses).
* ``plans``     -- named jobs that read a data folder and run operators,
  one per report, each a function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of ingest, dedupe, counts
  and the revision upsert.
"""

__all__ = ["schema"]
