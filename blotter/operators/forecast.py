"""Monthly forecasts: linear trends per key, and totals to expect once late reports are in.

For each key (e.g. neighborhood) all calendar months from the first to the
latest in the data are taken (or the last ``history`` ones), months without rows counting as 0.
An ordinary least-squares line through (month index, count) is projected
``horizon`` months ahead and floored at zero.

Zero months need no rows: with x = 0..H-1 over the window, the sums of x and
x^2 are the same for every key, so only the months that have rows enter the
per-key sums of y and x*y.  The whole fit is one grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter import schema as S
from blotter.functions.periods import month_start, months_between_starts
from blotter.session import ensure_checkpoint_dir


def monthly_trend_forecast(
    df: DataFrame, by: str = S.AREA, horizon: int = 3, history: int | None = None, ts: str = S.TIME
) -> DataFrame:
    """``<by>, date_month, forecast_offenses, trend_per_month, history_mean`` per future month."""
    monthly = (
        df.where(F.col(ts).isNotNull())
        .groupBy(by, month_start(ts).alias("date_month"))
        .agg(F.count(F.lit(1)).alias("offenses"))
    )
    first, last = monthly.agg(F.min("date_month"), F.max("date_month")).first()
    if last is None:
        return monthly.select(
            by,
            "date_month",
            F.lit(None).cast("double").alias("forecast_offenses"),
            F.lit(None).cast("double").alias("trend_per_month"),
            F.lit(None).cast("double").alias("history_mean"),
        ).limit(0)
    end = F.lit(last)
    if history is None:
        history = (last.year - first.year) * 12 + last.month - first.month + 1
    x = F.lit(history - 1) - months_between_starts(end, "date_month")
    window = monthly.where(x >= 0).select(by, x.alias("x"), F.col("offenses").cast("double").alias("y"))
    n = float(history)
    sx = history * (history - 1) / 2.0
    sxx = (history - 1) * history * (2 * history - 1) / 6.0
    fit = window.groupBy(by).agg(F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
    # A single month has no trend.
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx or 1.0)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    return fit.select(by, slope.alias("slope"), intercept.alias("intercept"), (F.col("sy") / F.lit(n)).alias("mean"), steps).select(
        by,
        F.add_months(end, F.col("h")).alias("date_month"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * (F.lit(history - 1) + F.col("h"))).alias(
            "forecast_offenses"
        ),
        F.col("slope").alias("trend_per_month"),
        F.col("mean").alias("history_mean"),
    )


def nowcast_months(df: DataFrame, ts: str = S.TIME, reported: str = "reported_date") -> DataFrame:
    """``date_month, reported, expected_total`` per month of occurrence since reporting began.

    ``expected_total`` carries a month's count on to the age of the oldest month, by the
    factors with which earlier months grew from one age to the next (chain ladder).
    Rows reported before they began don't count.  The rows are counted once; all
    else works on counts per month and delay.
    """
    months = df.where(F.col(reported) >= F.col(ts)).groupBy(month_start(ts).alias("date_month"), month_start(reported).alias("seen_month"))
    ensure_checkpoint_dir(df.sparkSession)
    counts = months.agg(F.count("*").alias("n")).checkpoint()  # a row per pair of months
    bounds = counts.agg(F.min("seen_month").alias("first"), F.max("seen_month").alias("last"))  # one row
    triangle = counts.join(F.broadcast(bounds)).where(F.col("date_month") >= F.col("first")).select(
        "date_month",
        "n",
        months_between_starts("seen_month", "date_month").cast("int").alias("delay"),
        months_between_starts("last", "date_month").cast("int").alias("age"),
    )
    # From age k to k + 1, over the months old enough to show both.
    steps = triangle.where("age > 0 AND delay <= age").withColumn("k", F.explode(F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), F.col("age") - 1)))
    growth = steps.groupBy("k").agg(F.sum("n").alias("after"), F.sum(F.when(F.col("delay") <= F.col("k"), F.col("n")).otherwise(0)).alias("before"))
    ages = bounds.select(F.explode(F.sequence(F.lit(0), months_between_starts("last", "first"))).alias("k"))
    factor = F.when(F.col("before") > 0, F.col("after") / F.col("before")).otherwise(1.0)
    onwards = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)  # a row per month of age
    still_to_come = ages.join(growth, "k", "left").select("k", F.product(factor).over(onwards).alias("still_to_come"))
    totals = triangle.groupBy("date_month", "age").agg(F.sum("n").alias("reported"))
    expected = F.col("reported") * F.col("still_to_come")
    return totals.join(still_to_come, F.col("age") == F.col("k")).select("date_month", "reported", expected.alias("expected_total"))
