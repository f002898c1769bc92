"""Structured Streaming jobs over the offense extract and its change feed.

All jobs take a streaming DataFrame (see :mod:`blotter.streaming.sources`),
keep their progress and state in a checkpoint folder, and can be stopped and
restarted at any micro-batch boundary without losing or repeating rows:

* ``start_dedupe`` -- streaming ``dropDuplicates`` over all columns into an
  append-only Parquet sink (exactly-once file sink).  No watermark: a copy
  arriving any time later is still suppressed, so the state grows with the
  number of distinct rows, by a digest for each.
* ``start_running_totals`` -- a stateful aggregation (state in the
  checkpoint); every micro-batch writes the complete, small result as a new
  snapshot folder named by batch id, so a replayed batch rewrites only its
  own folder.
* ``start_ingest`` -- ``foreachBatch`` checks each row once and adds it to a stored
  table; conflicts between an offense's rows are settled when the table is read.
* ``start_revision_upsert`` / ``start_current_timeline`` --
  ``foreachBatch`` merges into a stored table of offense buckets (see
  :mod:`blotter.sources.versions`).  A batch writes the buckets it touches
  to new folders and switches to them in one step, so a batch killed midway
  loses nothing, and running a batch again gives the same table.
* ``start_late_report_drops`` -- hourly report counts with a lateness bound:
  a row whose time is older than the largest time seen in earlier batches
  minus the bound is written to a drops table instead of being counted.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blotter import schema as S
from blotter.functions.timestamps import parse_time_text
from blotter.operators import validation as V
from blotter.operators.live_timeline import update_timeline
from blotter.operators.revisions import merge_into_table
from blotter.session import ensure_checkpoint_dir
from blotter.sources.versions import Version, newest_version

DEFAULT_BUCKETS = 64


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


# --- dedupe ------------------------------------------------------------------


_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _row_digest(rows: DataFrame) -> Column:
    """SHA-256 of a full row: equal for equal rows, where NaN equals NaN, 0.0 equals -0.0 and null equals null."""
    plain = lambda f: F.when(F.col(f.name) == 0, F.lit(0.0)).otherwise(F.col(f.name)) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
    return F.unhex(F.sha2(F.to_json(F.struct(*(plain(f).cast("string").alias(f.name) for f in rows.schema.fields))), 256))


def start_dedupe(stream: DataFrame, output_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emit each distinct full row once into a Parquet folder.

    The state holds a digest of each row, and lies on disk (RocksDB) rather than in memory.
    """
    once = stream.withColumn("_digest", _row_digest(stream)).dropDuplicates(["_digest"]).drop("_digest")
    writer = _writer(once, checkpoint, available_now).outputMode("append").format("parquet").option("path", output_path)
    conf = stream.sparkSession.conf
    before = conf.get(_STORE)
    conf.set(_STORE, _ROCKSDB)  # a query keeps the settings that it starts with
    try:
        return writer.start()
    finally:
        conf.set(_STORE, before)


# --- running totals -----------------------------------------------------------


def daily_report_totals(stream: DataFrame) -> DataFrame:
    """Rows and victims per calendar date of the parsed report time (NULL date kept)."""
    return stream.groupBy(F.to_date(parse_time_text("reported_date")).alias("report_date")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum("victim_count").cast("bigint").alias("victims")
    )


def neighborhood_totals(stream: DataFrame) -> DataFrame:
    """Rows and victims per raw neighborhood value (NULL kept, no imputation)."""
    return stream.groupBy("neighborhood_id").agg(
        F.count(F.lit(1)).alias("offenses"), F.sum("victim_count").cast("bigint").alias("victims")
    )


def start_running_totals(
    totals: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``totals`` (a streaming aggregate) current as snapshots under ``table_path``."""

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id:012d}")

    return _writer(totals, checkpoint, available_now).outputMode("complete").foreachBatch(write_snapshot).start()


def read_latest_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete snapshot written by :func:`start_running_totals`."""
    snapshots = spark.read.parquet(table_path)
    latest = snapshots.agg(F.max("batch")).first()[0]
    return snapshots.where(F.col("batch") == latest).drop("batch")


# --- streaming ingest -----------------------------------------------------------------


# Batches after which all stored rows are written anew without repeats, so that their files stay few.
FOLD_BATCHES = 64

# A raw row with the rules it breaks and its parsed times.
_CHECKED_SCHEMA = T.StructType(
    [
        *S.RAW_SCHEMA.fields,
        *(T.StructField(rule, T.BooleanType()) for rule in V.RULES),
        *(T.StructField(name, T.TimestampNTZType()) for name in V.PARSED_TIMES.values()),
    ]
)


def start_ingest(
    stream: DataFrame,
    codes: DataFrame,
    neighborhoods: DataFrame,
    state_path: str,
    checkpoint: str,
    buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True,
    ids_per_bucket: int | None = None,
) -> StreamingQuery:
    """Validate and load raw rows as they stream in.

    The state holds the raw rows seen so far, each checked against the rules when it
    arrived.  A micro-batch only adds its own rows, so a row costs the same however
    much is stored.  The offense table and the quarantine are read from the state (see
    :func:`ingested_offenses`, :func:`ingested_quarantine`), where a conflicting
    version of an offense sends its earlier rows to the quarantine, too.
    ``buckets`` and ``ids_per_bucket`` count for a new state only.
    """
    spark = stream.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        version = newest_version(spark, state_path) or Version(state_path, buckets=buckets, ids_per_bucket=ids_per_bucket)
        rows = V.rule_flags(batch.select(*S.RAW_COLUMNS), codes, neighborhoods, keep_parsed=True)
        if (batch_id + 1) % FOLD_BATCHES == 0:
            rows = version.read(spark, _CHECKED_SCHEMA).unionByName(rows).dropDuplicates()
            version = replace(version, folders=None)
        # Named by its batch, so that a batch that runs again replaces what it added.
        version.write_parts(rows, F.concat_ws("-", version.bucket(), F.lit(batch_id))).commit(spark)

    return _writer(stream, checkpoint, available_now).foreachBatch(add).start()


def _classified(spark: SparkSession, state_path: str) -> DataFrame:
    return V.classify_checked(newest_version(spark, state_path).read(spark, _CHECKED_SCHEMA))


def ingested_offenses(spark: SparkSession, state_path: str) -> DataFrame:
    """The offense table of a streaming ingest: loadable rows with parsed times."""
    return V.loadable(_classified(spark, state_path))


def ingested_quarantine(spark: SparkSession, state_path: str) -> DataFrame:
    """The quarantine of a streaming ingest: distinct rows with their reasons."""
    return V.quarantine(_classified(spark, state_path))


def publish_offenses(spark: SparkSession, state_path: str, offenses_path: str, quarantine_path: str) -> None:
    """Write the offense table (partitioned by year and month) and the quarantine."""
    ensure_checkpoint_dir(spark)
    classified = _classified(spark, state_path).checkpoint()
    (
        V.loadable(classified)
        .hint("rebalance", F.col("occurred_year"), F.col("occurred_month"))
        .write.mode("overwrite")
        .partitionBy("occurred_year", "occurred_month")
        .parquet(offenses_path)
    )
    V.quarantine(classified).write.mode("overwrite").parquet(quarantine_path)


# --- streaming change feed -----------------------------------------------------------------


def start_revision_upsert(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table made by :func:`blotter.operators.revisions.create_offense_table` current.

    An older or repeated revision never overwrites a newer one, and a late
    update cannot revive a deleted offense.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_table(batch, table_path)

    return _writer(stream, checkpoint, available_now).foreachBatch(merge).start()


def start_current_timeline(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the timeline made by :func:`blotter.operators.live_timeline.create_timeline` current with the change feed."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        update_timeline(batch, path)

    return _writer(stream, checkpoint, available_now).foreachBatch(merge).start()


# --- late report drops ---------------------------------------------------------------------


def _read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The stored rows, or None before the first write; any other failure ends the batch, which then runs again."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def start_late_report_drops(
    stream: DataFrame,
    output_path: str,
    checkpoint: str,
    lateness: dt.timedelta = dt.timedelta(days=2),
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly report counts with a lateness bound, writing the rows dropped as too late.

    The bound follows Spark's watermark rule: the largest report time seen in
    *earlier* batches minus ``lateness``.  Rows older than that go to
    ``drops``; the rest add to hourly partial counts.  Each batch writes only
    folders named by its batch id (counts, drops and its largest time), so a
    replayed batch replaces just its own output.
    """
    spark = stream.sparkSession
    bound_s = int(lateness.total_seconds())

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("*", parse_time_text("reported_date").alias("report_time"))
        marks = _read_if_exists(spark, f"{output_path}/max_time", "max_time timestamp_ntz, batch long")
        seen = marks.where(F.col("batch") < batch_id).agg(F.max("max_time")).first()[0] if marks is not None else None
        late = F.lit(False)
        if seen is not None:
            watermark = seen - dt.timedelta(seconds=bound_s)
            late = F.coalesce(F.col("report_time") < F.lit(watermark).cast("timestamp_ntz"), F.lit(False))
        flagged = rows.withColumn("_late", late).checkpoint()
        flagged.where("_late").drop("_late").write.mode("overwrite").parquet(
            f"{output_path}/drops/batch={batch_id:012d}"
        )
        (
            flagged.where(~F.col("_late"))
            .groupBy(F.date_trunc("hour", "report_time").cast("timestamp_ntz").alias("report_hour"))
            .agg(F.count(F.lit(1)).alias("reports"))
            .write.mode("overwrite")
            .parquet(f"{output_path}/counts/batch={batch_id:012d}")
        )
        flagged.agg(F.max("report_time").alias("max_time")).write.mode("overwrite").parquet(
            f"{output_path}/max_time/batch={batch_id:012d}"
        )

    return _writer(stream, checkpoint, available_now).foreachBatch(handle).start()


def hourly_report_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Hourly counts accepted so far (partial counts of all batches summed)."""
    return (
        spark.read.parquet(f"{output_path}/counts")
        .groupBy("report_hour")
        .agg(F.sum("reports").cast("bigint").alias("reports"))
    )


def dropped_reports(spark: SparkSession, output_path: str) -> DataFrame:
    """Rows dropped as too late, with the batch that dropped them."""
    return spark.read.parquet(f"{output_path}/drops")
