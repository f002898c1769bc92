"""Incident-level and dimensional reports: per-incident structure, cube, rankings.

Joins to the neighborhood lookup run after aggregation, so the join input
is one row per distinct neighborhood value rather than one per offense, and
the lookup side is broadcast only after a bounded size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter import schema as S
from blotter.functions.periods import month_start
from blotter.session import small_side


def offenses_per_incident(offenses: DataFrame) -> DataFrame:
    """How many incidents carry exactly k offenses, per k."""
    per_incident = offenses.groupBy("incident_id").agg(F.count(F.lit(1)).alias("k"))
    return per_incident.groupBy(F.col("k").cast("int").alias("offenses_in_incident")).agg(
        F.count(F.lit(1)).alias("incidents")
    )


def co_occurring_categories(offenses: DataFrame) -> DataFrame:
    """Incidents per unordered pair of distinct categories occurring together.

    Each incident's distinct categories are gathered into a sorted set; its
    size is bounded by the number of category values, so the pairs per
    incident are bounded by that dimension, never by the incident's rows.
    """
    sets = (
        offenses.where(F.col(S.CATEGORY).isNotNull())
        .groupBy("incident_id")
        .agg(F.array_sort(F.collect_set(S.CATEGORY)).alias("cats"))
        .where(F.size("cats") > 1)
    )
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "cats",
                    lambda a, i: F.transform(
                        F.slice("cats", i + 2, F.size("cats")), lambda b: F.struct(a.alias("a"), b.alias("b"))
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")).agg(
        F.count(F.lit(1)).alias("incidents")
    )


def repeat_addresses(offenses: DataFrame, min_offenses: int = 3) -> DataFrame:
    """(address, month) pairs with at least ``min_offenses`` offenses."""
    return (
        offenses.where(F.col("incident_address").isNotNull())
        .groupBy("incident_address", month_start(S.TIME).alias("date_month"))
        .agg(F.count(F.lit(1)).alias("offenses"))
        .where(F.col("offenses") >= min_offenses)
    )


def by_district(cleaned: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Rows and victims per police district, via the neighborhood lookup (exact match)."""
    per_nbhd = cleaned.groupBy(S.AREA).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(S.VICTIMS).cast("bigint").alias("_v")
    )
    lk = small_side(neighborhoods.select(F.col("neighborhood_id").alias("_id"), "district_id"))
    joined = per_nbhd.join(lk, per_nbhd[S.AREA] == lk["_id"], "left")
    return joined.groupBy("district_id").agg(
        F.sum("_n").cast("bigint").alias("offenses"), F.sum("_v").cast("bigint").alias("victims")
    )


def incident_rates(offenses: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Yearly offenses per 1,000 residents per neighborhood (NULL without population)."""
    counts = (
        offenses.where(F.col(S.AREA).isNotNull())
        .groupBy(S.AREA, "occurred_year")
        .agg(F.count(F.lit(1)).alias("offenses"))
    )
    lk = small_side(neighborhoods.select("neighborhood_id", "population"))
    return counts.join(lk, S.AREA, "inner").select(
        S.AREA,
        "occurred_year",
        "offenses",
        (F.col("offenses") * F.lit(1000.0) / F.col("population")).alias("rate_per_1000"),
    )


def district_rates(offenses: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Offenses and victims per district and year, per 1,000 residents.

    Offenses are counted per (neighborhood, year) first, so the lookup join
    sees one row per neighborhood and year.  A district's population is the
    sum of its neighborhoods' known populations; rates are NULL without one and
    cover only the offenses of the neighborhoods that it counts.
    """
    per_nbhd = (
        offenses.where(F.col(S.AREA).isNotNull())
        .groupBy(S.AREA, "occurred_year")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(S.VICTIMS).cast("bigint").alias("_v"))
    )
    lk = small_side(neighborhoods.select("neighborhood_id", "district_id", "population"))
    known = F.col("population").isNotNull()
    per_district = (
        per_nbhd.join(lk, S.AREA, "inner")
        .groupBy("district_id", "occurred_year")
        .agg(
            F.sum("_n").cast("bigint").alias("offenses"),
            F.sum("_v").cast("bigint").alias("victims"),
            F.sum(F.when(known, F.col("_n")).otherwise(0)).alias("_known_offenses"),
            F.sum(F.when(known, F.col("_v")).otherwise(0)).alias("_known_victims"),
        )
    )
    population = small_side(
        lk.groupBy("district_id").agg(F.sum("population").cast("bigint").alias("population"))
    )

    def per_1000(c: str):
        return F.when(F.col("population") > 0, F.col(c) * F.lit(1000.0) / F.col("population"))

    return per_district.join(population, "district_id", "left").select(
        "district_id",
        "occurred_year",
        "offenses",
        "victims",
        "population",
        per_1000("_known_offenses").alias("offenses_per_1000"),
        per_1000("_known_victims").alias("victims_per_1000"),
    )


def incident_cube(cleaned: DataFrame, ts: str = S.TIME) -> DataFrame:
    """Rows and victims for all eight groupings of (category, neighborhood, year).

    Rows are counted per finest group first, so only those few groups are
    copied for the eight groupings.
    """
    finest = cleaned.groupBy(S.CATEGORY, S.AREA, F.year(ts).alias("year")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(S.VICTIMS).alias("_v")
    )
    return (
        finest.cube(S.CATEGORY, S.AREA, "year")
        .agg(
            F.grouping_id().cast("int").alias("grouping_id"),
            F.sum("_n").cast("bigint").alias("offenses"),
            F.sum("_v").cast("bigint").alias("victims"),
        )
        .select(S.CATEGORY, S.AREA, "year", "grouping_id", "offenses", "victims")
    )


def top_per_group(
    df: DataFrame, group: str, key: str, n: int, count_name: str = "offenses"
) -> DataFrame:
    """The ``n`` most frequent ``key`` values per ``group``, ranked 1..n, ties by key."""
    counts = df.groupBy(group, key).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(group).orderBy(F.col(count_name).desc(), F.col(key).asc())
    return (
        counts.select(group, key, count_name, F.row_number().over(w).cast("int").alias("rank"))
        .where(F.col("rank") <= n)
        .select(group, "rank", key, count_name)
    )
