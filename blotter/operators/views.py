"""The dashboard's views: every chart's data for both measures, stored and read by name.

All views come from one pass over the cleaned rows: rows are counted per finest
combination of keys first, and only those counts are grouped again for each view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schema as S
from blotter.functions.periods import month_start
from blotter.sources.versions import Version, newest_version

# Each view and its keys.
VIEWS = {
    "day": ["day"],
    "month": ["month"],
    "year": ["year"],
    "neighborhood": [S.AREA],
    "category": [S.CATEGORY],
    "timeline": ["month", S.AREA],
    "victim_count": ["num_victims"],
    "matrix": [S.CATEGORY, S.AREA],
}

_PERIODS = ["day", "month", "year"]

VIEW_SCHEMA = T.StructType(
    [
        T.StructField("view", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField(S.AREA, T.StringType()),
        T.StructField(S.CATEGORY, T.StringType()),
        T.StructField("num_victims", T.IntegerType()),
        T.StructField("crimes", T.LongType()),
        T.StructField("victims", T.LongType()),
    ]
)


def dashboard_views(cleaned: DataFrame) -> DataFrame:
    """All views of the cleaned rows in one table (see ``VIEW_SCHEMA``); keys a view doesn't have are NULL."""
    finest = cleaned.groupBy(F.to_date(S.TIME).alias("day"), S.AREA, S.CATEGORY, F.col(S.VICTIMS).alias("num_victims")).agg(
        F.count("*").alias("crimes")
    )
    dated = finest.select(
        "*",
        month_start("day").alias("month"),
        F.to_date(F.date_trunc("year", "day")).alias("year"),
        (F.col("num_victims") * F.col("crimes")).cast("long").alias("victims"),
    )
    keys = [*_PERIODS, S.AREA, S.CATEGORY, "num_victims"]
    grouped = dated.groupingSets([[F.col(key) for key in own] for own in VIEWS.values()], *keys)
    counted = grouped.agg(F.sum("crimes").alias("crimes"), F.sum("victims").alias("victims"), F.grouping_id(*keys).alias("_left_out"))
    # Bits of the keys that a view leaves out, the last key's lowest.
    left_out = {name: sum(1 << k for k, key in enumerate(reversed(keys)) if key not in own) for name, own in VIEWS.items()}
    view = F.coalesce(*(F.when(F.col("_left_out") == bits, name) for name, bits in left_out.items()))
    columns = {"view": view, "period": F.coalesce(*_PERIODS)}
    return counted.select(*(columns.get(name, F.col(name)).alias(name) for name in VIEW_SCHEMA.fieldNames()))


def publish_views(cleaned: DataFrame, path: str) -> None:
    """Store all views of the cleaned rows in ``path``, in place of those stored there before."""
    spark = cleaned.sparkSession
    last = newest_version(spark, path)
    emptied = Version(path, last.number) if last else Version(path)
    emptied.write_parts(dashboard_views(cleaned), F.col("view")).commit(spark)


def read_view(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """The stored view of that name, or all of them."""
    return newest_version(spark, path).read(spark, VIEW_SCHEMA, None if name is None else [name])
