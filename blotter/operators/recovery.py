"""Recovery of quarantined offenses whose only fault is how a key is written.

A neighborhood that differs from a known one only by case or spaces is mended, and so is a
category that does, or is missing where the offense's code tells it.  The usual
rules then decide again, conflicts between an offense's rows included.

Offenses and quarantine are stored together, so that an offense leaves one
and enters the other in a single step (see :mod:`blotter.sources.versions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schema as S
from blotter.functions.keys import slug_key
from blotter.operators import validation as V
from blotter.session import ensure_checkpoint_dir, small_side
from blotter.sources.versions import new_table, newest_version

_QUARANTINE = T.StructType([*S.RAW_SCHEMA.fields, T.StructField("reasons", T.ArrayType(T.StringType()))])


def mend_keys(raw: DataFrame, codes: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """The raw rows with neighborhoods and categories as the lookups write them, where that is certain."""
    known = neighborhoods.select("neighborhood_id").distinct()
    exact = small_side(known.select(F.col("neighborhood_id").alias("_exact")))
    meant = small_side(known.select(F.col("neighborhood_id").alias("_meant")))
    pairs = small_side(
        codes.select(
            F.col("offense_code").alias("_code"),
            F.col("offense_code_extension").alias("_extension"),
            F.col("offense_type_id").alias("_type"),
            F.col("offense_category_id").alias("_category"),
        )
    )
    same_offense = (
        (F.col("offense_code") == F.col("_code"))
        & (F.col("offense_code_extension") == F.col("_extension"))
        & (F.col("offense_type_id") == F.col("_type"))
    )
    joined = (
        raw.join(exact, F.col("neighborhood_id") == F.col("_exact"), "left")
        .join(meant, slug_key("neighborhood_id") == F.col("_meant"), "left")
        .join(pairs, same_offense, "left")
    )
    category = F.col("offense_category_id")
    fits = F.coalesce(F.col("_type").isNotNull() & (category.isNull() | (slug_key(category) == F.col("_category"))), F.lit(False))
    mended = {
        "neighborhood_id": F.coalesce("_exact", "_meant", "neighborhood_id"),
        "offense_category_id": F.when(fits, F.col("_category")).otherwise(category),
    }
    return joined.select(*(mended.get(name, F.col(name)).alias(name) for name in raw.columns))


def store_ingest(raw: DataFrame, codes: DataFrame, neighborhoods: DataFrame, path: str) -> None:
    """Ingest the raw extract into the new folder ``path``: the offense table and its quarantine."""
    ensure_checkpoint_dir(raw.sparkSession)
    classified = V.classify(raw, codes, neighborhoods).checkpoint()
    offenses = new_table(V.loadable(classified), path, ids=raw)
    offenses.write_summary(V.quarantine(classified), "quarantine").commit(raw.sparkSession)


def recover_quarantined(spark: SparkSession, path: str, codes: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Move every offense that mending saves from the stored quarantine to the stored offense table.

    Returns the recovered offenses; when run again there are none left.  Offenses
    already in the table never change, and other quarantined rows keep their reasons.
    """
    ensure_checkpoint_dir(spark)
    version = newest_version(spark, path)
    quarantine = version.read_summary(spark, "quarantine", _QUARANTINE)
    # All rows of an offense outside the table are in quarantine, so conflicts between them show here.
    mended = mend_keys(quarantine.select(*S.RAW_COLUMNS), codes, neighborhoods)
    recovered = V.offense_table(mended, codes, neighborhoods).checkpoint()
    if not recovered.isEmpty():
        saved = recovered.select(F.col("offense_id").alias("_saved"))
        left = quarantine.join(saved, F.col("offense_id").eqNullSafe(F.col("_saved")), "left_anti")
        version.add(recovered).write_summary(left, "quarantine").commit(spark)
    return recovered


def stored_offenses(spark: SparkSession, path: str) -> DataFrame:
    """The offense table stored in ``path``."""
    return newest_version(spark, path).read(spark, S.OFFENSE_SCHEMA)


def stored_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine stored in ``path``, with reasons."""
    return newest_version(spark, path).read_summary(spark, "quarantine", _QUARANTINE)
