"""Totals per month and neighborhood that follow the change feed.

The stored state holds, for every offense, the revision that decided it and
what the offense adds to the totals.  When a newer revision arrives, the
offense's old contribution is taken back and its new one added, so an update
reads the offenses it changes and the small table of totals, never all offenses.
State and totals are switched in one step (see :mod:`blotter.sources.versions`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schema as S
from blotter.operators.revisions import latest_revisions, newer_revisions
from blotter.sources.versions import new_table, newest_version

_KEYS = ["date_month", S.AREA]
_STATE = T.StructType(
    [
        T.StructField("offense_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("revision_id", T.LongType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("date_month", T.DateType()),
        T.StructField(S.AREA, T.StringType()),
        T.StructField(S.VICTIMS, T.IntegerType()),
    ]
)
# ``counted`` offenses have a victim count; without any, the total is unknown rather than 0.
_TOTALS = T.StructType(
    [
        T.StructField("date_month", T.DateType()),
        T.StructField(S.AREA, T.StringType()),
        *(T.StructField(name, T.LongType()) for name in ("offenses", "counted", "victims")),
    ]
)


def _state(offenses: DataFrame, present: Column, changed_at: Column, revision_id: Column) -> DataFrame:
    month = F.to_date(F.date_trunc("month", S.TIME))
    columns = {"changed_at": changed_at.cast("timestamp_ntz"), "revision_id": revision_id.cast("long"), "present": present, "date_month": month}
    return offenses.select(*(columns.get(name, F.col(name)).alias(name) for name in _STATE.fieldNames()))


def _contributions(offenses: DataFrame, sign: int) -> DataFrame:
    """What the present offenses add to the totals, or take from them."""
    return offenses.where("present").select(
        *_KEYS,
        F.lit(sign).cast("long").alias("offenses"),
        F.when(F.col(S.VICTIMS).isNull(), 0).otherwise(sign).cast("long").alias("counted"),
        (F.coalesce(S.VICTIMS, F.lit(0)) * sign).cast("long").alias("victims"),
    )


def _summed(parts: DataFrame) -> DataFrame:
    sums = parts.groupBy(*_KEYS).agg(*(F.sum(name).alias(name) for name in ("offenses", "counted", "victims")))
    return sums.where("offenses > 0")


def create_timeline(offenses: DataFrame, path: str, ids: DataFrame | None = None) -> None:
    """Store the state and totals of the offense table ``offenses`` in the new folder ``path``.

    ``ids`` may be the extract that ``offenses`` comes from, to size the state's parts by.
    """
    spark, none = offenses.sparkSession, F.lit(None)
    version = new_table(_state(offenses, F.lit(True), none, none), path, ids)
    version.write_summary(_summed(_contributions(version.read(spark, _STATE), 1)), "totals").commit(spark)


def update_timeline(revisions: DataFrame, path: str) -> None:
    """Bring the timeline in ``path`` up to date with more of the change feed.

    Parts of the feed may come in any order and more than once.
    """
    spark = revisions.sparkSession
    version = newest_version(spark, path)
    touched = version.touched(revisions)
    if not touched:
        return
    stored = version.read(spark, _STATE, touched)
    latest = latest_revisions(revisions)
    latest = _state(latest, F.col("change_type") != "delete", F.col("changed_at"), F.col("revision_id"))
    changes = newer_revisions(latest, stored).persist()
    new, old = changes.drop("replaced"), changes.where("replaced IS NOT NULL").select("replaced.*")
    totals = version.read_summary(spark, "totals", _TOTALS).unionByName(_contributions(new, 1)).unionByName(_contributions(old, -1))
    kept = stored.join(new.select("offense_id"), "offense_id", "left_anti")
    version.write(kept.unionByName(new)).write_summary(_summed(totals), "totals").commit(spark)
    changes.unpersist()


def read_timeline(spark: SparkSession, path: str) -> DataFrame:
    """``date_month, neighborhood_id, offenses, victims`` of the offenses as they stand."""
    totals = newest_version(spark, path).read_summary(spark, "totals", _TOTALS)
    return totals.select(*_KEYS, "offenses", F.when(F.col("counted") > 0, F.col("victims")).alias("victims"))
