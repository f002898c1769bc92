"""Profiling: schema report, row count, missing-value counts, lookups.

Each profile is a single global aggregate (partial aggregation per task,
one tiny final merge), so it costs one scan whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.FloatType, T.DoubleType)


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``ordinal`` (from 1), lower-case ``column_name``, ``data_type``.

    Only the schema is consulted; no data is read.
    """
    rows = [(i + 1, f.name.lower(), f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    out = T.StructType(
        [
            T.StructField("ordinal", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
        ]
    )
    return df.sparkSession.createDataFrame(rows, out)


def row_count(df: DataFrame) -> DataFrame:
    """Exactly one row: ``row_count``, every row counted."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating columns (``isnan`` is never applied to text)."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_counts(df: DataFrame) -> DataFrame:
    """One wide row: per column, the count of NULL (or NaN in floating columns)."""
    return df.agg(
        *[F.count_if(is_missing(df, n)).cast("bigint").alias(n) for n in df.columns]
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` once (NULL forms one row); exact comparison."""
    return df.select(column).distinct()


def column_max(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Exactly one row holding the largest value of ``column``."""
    return df.agg(F.max(column).alias(alias))
