"""Applying and auditing the extract's change feed.

The deciding revision of an offense is its latest by ``(changed_at,
revision_id)``; arrival order never matters and repeated deliveries are
identical, so they change nothing.  The latest
revision of each offense is found first, by an aggregate over the feed alone;
the offense table then loses the offenses that those revisions replace (an
anti join, which broadcasts a small feed) and gains their images.

A stored table keeps, for each offense, the revision that decided it, deletes
included, so that a feed may arrive in parts and in any order.

History queries order each offense's distinct revisions with a window.
Repeated deliveries are removed first by an aggregate that combines
map-side, so a burst of copies never reaches one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schema as S
from blotter.functions.timestamps import parse_time_text
from blotter.sources.versions import new_table, newest_version

_IMAGE = list(S.RAW_COLUMNS)

# A stored offense with the revision that decided it; all three are null before the first.
STORED_SCHEMA = T.StructType(
    [
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("revision_id", T.LongType()),
        T.StructField("change_type", T.StringType()),
        *S.CURRENT_SCHEMA.fields[:-1],
    ]
)


def _image_with_parsed_times() -> list:
    return [parse_time_text(c).alias(c) if c in S.TIME_COLUMNS else F.col(c) for c in _IMAGE]


def up_to(revisions: DataFrame, as_of: dt.datetime | str | None) -> DataFrame:
    """Only revisions made at or before ``as_of`` (pushed into the Parquet scan)."""
    if as_of is None:
        return revisions
    bound = F.lit(as_of).cast("timestamp_ntz") if isinstance(as_of, str) else F.lit(as_of)
    return revisions.where(F.col("changed_at") <= bound.cast("timestamp_ntz"))


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The deciding revision of each offense, deletes included, with parsed times."""
    images = revisions.select("changed_at", "revision_id", "change_type", *_image_with_parsed_times())
    latest = images.groupBy("offense_id").agg(
        F.max_by(F.struct(*images.columns), F.struct("changed_at", "revision_id")).alias("latest")
    )
    return latest.select("latest.*")


def current_offenses(state: DataFrame) -> DataFrame:
    """Offenses that are not deleted: raw columns and ``last_revision_id``."""
    present = state.where(F.coalesce(F.col("change_type"), F.lit("")) != "delete")
    return present.select(*_IMAGE, F.col("revision_id").alias("last_revision_id"))


def _unrevised(base: DataFrame) -> DataFrame:
    """Offense rows that no revision has touched yet, as rows of a stored table."""
    return base.select(
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("bigint").alias("revision_id"),
        F.lit(None).cast("string").alias("change_type"),
        *_IMAGE,
    )


def apply_revisions(base: DataFrame, revisions: DataFrame) -> DataFrame:
    """Current state: each offense's latest insert/update image, deletes removed.

    ``base`` is the offense table (raw columns with parsed times; extra
    columns are ignored).  Output has the raw columns plus ``last_revision_id``
    (NULL for offenses no revision touched).  Repeated deliveries change nothing.
    """
    latest = latest_revisions(revisions)
    kept = _unrevised(base).join(latest.select("offense_id"), "offense_id", "left_anti")
    return current_offenses(kept.unionByName(latest))


def create_offense_table(base: DataFrame, path: str, ids: DataFrame | None = None, in_ranges: bool = False) -> None:
    """Store the offense table ``base`` in the new folder ``path``, ready for merges.

    ``ids`` may be the extract that ``base`` comes from, to size the table's parts by.
    With ``in_ranges``, ``base`` lies in ranges of ids already and is not shuffled again.
    """
    new_table(_unrevised(base), path, ids, in_ranges).commit(base.sparkSession)


def net_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The changes that turn the offenses ``before`` into those ``after``: ``change_type`` and the raw columns.

    Inserts and updates carry the new values.  Deletes carry only the ids.
    """
    side = lambda df, name: df.select(F.col("offense_id").alias(f"_{name}_id"), F.struct(*_IMAGE).alias(name))
    both = side(before, "old").join(side(after, "new"), F.col("_old_id") == F.col("_new_id"), "full")
    kind = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    ids = {c: F.when(F.col("new").isNull(), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")) for c in ("offense_id", "incident_id")}
    values = [ids.get(name, F.col(f"new.{name}")).alias(name) for name in _IMAGE]
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(kind.alias("change_type"), *values)


def newer_revisions(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Those of the ``latest`` revisions that decide their offense against what is stored.

    Adds ``replaced``: the stored row that gives way, or null.
    """
    old = stored.select(F.col("offense_id").alias("_stored_id"), F.struct(*stored.columns).alias("replaced"))
    joined = latest.join(old, F.col("offense_id") == F.col("_stored_id"), "left").drop("_stored_id")
    known = F.col("replaced.changed_at")
    return joined.where(known.isNull() | (F.struct("changed_at", "revision_id") > F.struct("replaced.changed_at", "replaced.revision_id")))


def merge_into_table(revisions: DataFrame, path: str) -> None:
    """Apply revisions to the table stored in ``path``.

    Only the ranges of offenses that the revisions touch are rewritten.  A
    revision older than the one that decided an offense changes nothing, so
    parts of a feed may be merged in any order and more than once.  One merge
    runs at a time.
    """
    spark = revisions.sparkSession
    version = newest_version(spark, path)
    touched = version.touched(revisions)
    if not touched:
        return
    stored = version.read(spark, STORED_SCHEMA, touched).withColumn("_arrived", F.lit(False))
    both = stored.unionByName(latest_revisions(revisions).withColumn("_arrived", F.lit(True)))
    # One shuffle brings each offense's rows together and deals out the ranges that are written.
    newest_first = [F.desc_nulls_last("changed_at"), F.desc_nulls_last("revision_id"), F.col("_arrived")]
    place = F.rank().over(Window.partitionBy("offense_id").orderBy(*newest_first))
    decided = both.repartitionByRange("offense_id").withColumn("_place", place).where("_place = 1")
    version.write(decided.drop("_arrived", "_place"), in_ranges=True).commit(spark)


def read_offense_table(spark: SparkSession, path: str) -> DataFrame:
    """The offenses of the table stored in ``path``, with ``last_revision_id``."""
    return current_offenses(newest_version(spark, path).read(spark, STORED_SCHEMA))


def distinct_revisions(revisions: DataFrame) -> DataFrame:
    """Each revision once: repeated deliveries are identical rows and collapse map-side."""
    return revisions.dropDuplicates()


def _revision_order():
    return Window.partitionBy("offense_id").orderBy("changed_at", "revision_id")


def history_versions(revisions: DataFrame) -> DataFrame:
    """One row per revision with the interval ``[valid_from, valid_to)`` it was current."""
    w = _revision_order()
    revs = distinct_revisions(
        revisions.select(
            "offense_id", "revision_id", "change_type", "changed_at",
            "offense_category_id", "neighborhood_id", "victim_count",
        )
    )
    nxt = F.lead("changed_at").over(w)
    return revs.select(
        "offense_id",
        "revision_id",
        "change_type",
        F.col("changed_at").alias("valid_from"),
        nxt.alias("valid_to"),
        (nxt.isNull() & (F.col("change_type") != "delete")).alias("is_current"),
        "offense_category_id",
        "neighborhood_id",
        "victim_count",
    )


def activity_by_day(revisions: DataFrame) -> DataFrame:
    """Distinct revisions and distinct offenses per day of ``changed_at`` and change type.

    A revision belongs to one offense, so distinct offenses are counted by a
    second, much smaller aggregation over (day, type, offense) groups.
    """
    keyed = revisions.select(
        F.to_date("changed_at").alias("change_date"), "change_type", "offense_id", "revision_id"
    )
    per_offense = (
        keyed.dropDuplicates()
        .groupBy("change_date", "change_type", "offense_id")
        .agg(F.count(F.lit(1)).alias("_revisions"))
    )
    return per_offense.groupBy("change_date", "change_type").agg(
        F.sum("_revisions").cast("bigint").alias("revisions"),
        F.count(F.lit(1)).alias("offenses"),
    )


def category_reclassifications(revisions: DataFrame) -> DataFrame:
    """Category changes between consecutive insert/update revisions of an offense."""
    w = _revision_order()
    revs = distinct_revisions(
        revisions.where(F.col("change_type").isin("insert", "update")).select(
            "offense_id", "revision_id", "changed_at", "offense_category_id"
        )
    )
    prev = F.lag("offense_category_id").over(w)
    first = F.row_number().over(w) == 1
    steps = revs.select(
        prev.alias("from_category"),
        F.col("offense_category_id").alias("to_category"),
        first.alias("_first"),
    )
    return (
        steps.where(~F.col("_first") & ~F.col("from_category").eqNullSafe(F.col("to_category")))
        .groupBy("from_category", "to_category")
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def feed_checks(revisions: DataFrame, reports: DataFrame) -> DataFrame:
    """Three health checks on the feed: ``check, violations``.

    * ``duplicate_deliveries`` -- feed rows beyond the first per revision;
    * ``orphan_changes`` -- updates/deletes of an offense that is neither in
      the extract nor inserted by an earlier revision;
    * ``changes_after_delete`` -- inserts/updates after a delete of the offense.
    """
    dup = revisions.groupBy("revision_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_deliveries")
    )
    w = _revision_order().rowsBetween(Window.unboundedPreceding, -1)
    revs = distinct_revisions(revisions.select("offense_id", "revision_id", "changed_at", "change_type"))
    marked = revs.select(
        "offense_id",
        "change_type",
        F.coalesce(F.max((F.col("change_type") == "insert").cast("int")).over(w), F.lit(0)).alias("_ins_before"),
        F.coalesce(F.max((F.col("change_type") == "delete").cast("int")).over(w), F.lit(0)).alias("_del_before"),
    )
    known = reports.select("offense_id").distinct().withColumn("_known", F.lit(1))
    joined = marked.join(known, "offense_id", "left")
    checks = joined.agg(
        F.count_if(
            F.col("change_type").isin("update", "delete")
            & F.col("_known").isNull()
            & (F.col("_ins_before") == 0)
        ).alias("orphan_changes"),
        F.count_if(F.col("change_type").isin("insert", "update") & (F.col("_del_before") == 1)).alias(
            "changes_after_delete"
        ),
    )
    return (
        dup.unpivot([], ["duplicate_deliveries"], "check", "violations")
        .unionByName(checks.unpivot([], ["orphan_changes", "changes_after_delete"], "check", "violations"))
        .select("check", F.col("violations").cast("bigint").alias("violations"))
    )
