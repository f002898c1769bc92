"""Expected victims of offenses whose victim count is missing.

An offense's estimate is the mean of its type, drawn towards the mean of its
category, which is itself drawn towards the mean of all: the fewer offenses a
group has, the more the wider group counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter import schema as S
from blotter.session import small_side

# A wider group's mean counts as much as so many offenses of the narrower group.
PRIOR_OFFENSES = 20

_TYPE = "offense_type_id"


def expected_victims(known: DataFrame) -> tuple[DataFrame, Column]:
    """Expected victims per category and type, and those of any other offense.

    ``known`` holds the offenses to learn from.  Their sums per type are few, so
    the wider means are taken from those.
    """
    sums = known.groupBy(S.CATEGORY, _TYPE).agg(F.count(S.VICTIMS).alias("n"), F.sum(S.VICTIMS).alias("victims"))
    over = lambda *keys: (F.sum("n").over(Window.partitionBy(*keys)), F.sum("victims").over(Window.partitionBy(*keys)))
    (all_n, all_victims), (own_n, own_victims) = over(), over(S.CATEGORY)
    drawn = lambda victims, n, wider: (victims + PRIOR_OFFENSES * wider) / (n + PRIOR_OFFENSES)
    category = drawn(own_victims, own_n, all_victims / all_n)
    means = sums.withColumn("_category_mean", category).select(
        S.CATEGORY, _TYPE, drawn(F.col("victims"), F.col("n"), F.col("_category_mean")).alias("expected")
    )
    return means, known.agg(F.coalesce(F.avg(S.VICTIMS), F.lit(0.0))).scalar()


def estimate_victims(offenses: DataFrame, held_out: Column) -> DataFrame:
    """``offense_id, held_out, estimated_victims`` for every offense without a victim count, or held out.

    The victim counts of offenses that meet ``held_out`` never enter an estimate, so
    they can test it.
    """
    counted = F.col(S.VICTIMS).isNotNull()
    held_out = counted & F.coalesce(held_out, F.lit(False))
    means, otherwise = expected_victims(offenses.where(counted & ~held_out))
    asked = offenses.where(~counted | held_out).select("offense_id", held_out.alias("held_out"), S.CATEGORY, _TYPE)
    means = small_side(means).withColumnsRenamed({S.CATEGORY: "_category", _TYPE: "_type"})
    same = F.col(S.CATEGORY).eqNullSafe(F.col("_category")) & F.col(_TYPE).eqNullSafe(F.col("_type"))
    return asked.join(means, same, "left").select("offense_id", "held_out", F.coalesce("expected", otherwise).alias("estimated_victims"))
