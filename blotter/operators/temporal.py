"""Time-based analyses: gap-filled series, trailing windows, anomalies, delays.

Pattern used throughout: aggregate the offense rows first (partial
aggregation, one shuffle on a small key), then run windows over the
aggregated series.  Windows are partitioned by a dimension (neighborhood,
year, category) whose per-partition size is bounded by the calendar, never
by the row count.  Trailing statistics over the whole daily series avoid an
unpartitioned window: each day's value is fanned out to the 28 following
days and summed per day, an equi-aggregation Spark spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter import schema as S
from blotter.functions.periods import day_of, hours_between, month_start, months_between_starts
from blotter.session import ensure_checkpoint_dir


def daily_counts(df: DataFrame, ts: str = S.TIME) -> DataFrame:
    """Rows and victims per calendar date (NULL times left out)."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(day_of(ts).alias("date"))
        .agg(F.count(F.lit(1)).alias("offenses"), F.sum(S.VICTIMS).cast("bigint").alias("victims"))
    )


def gap_filled_daily(df: DataFrame, ts: str = S.TIME) -> DataFrame:
    """Every date from the first through the last occurrence, zero-filled.

    The calendar comes from the daily aggregate's min and max date, so its
    size is the number of days spanned, independent of the row count.  The
    daily aggregate is used twice, so it is checkpointed (it has one row per
    day) instead of scanning the rows twice.
    """
    ensure_checkpoint_dir(df.sparkSession)
    daily = daily_counts(df, ts).checkpoint()
    calendar = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("date")
    )
    return calendar.join(daily, "date", "left").select(
        "date",
        F.coalesce("offenses", F.lit(0)).cast("bigint").alias("offenses"),
        F.coalesce("victims", F.lit(0)).cast("bigint").alias("victims"),
    )


def trailing_stats(series: DataFrame, value: str, days: int = 28) -> DataFrame:
    """Mean and population SD of ``value`` over the ``days`` previous dates.

    Each date's value is sent to the ``days`` following dates and summed
    there (exact integer sums), so only dates with a full window are kept.
    """
    spread = series.select(
        F.explode(F.sequence(F.date_add("date", 1), F.date_add("date", days))).alias("date"),
        F.col(value).cast("bigint").alias("_v"),
    )
    sums = spread.groupBy("date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_v").alias("_s"),
        F.sum(F.col("_v") * F.col("_v")).alias("_ss"),
    )
    n = float(days)
    mean = F.col("_s") / F.lit(n)
    var = (F.col("_ss") * F.lit(n) - F.col("_s") * F.col("_s")) / F.lit(n * n)
    return (
        series.join(sums.where(F.col("_n") == days), "date", "inner")
        .select(
            "date",
            F.col(value),
            mean.alias("trailing_mean"),
            F.sqrt(F.greatest(var, F.lit(0.0))).alias("trailing_sd"),
        )
    )


def daily_anomalies(df: DataFrame, days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Dates whose offense count exceeds trailing mean + ``sigmas`` x trailing SD."""
    series = gap_filled_daily(df.select(S.TIME, S.VICTIMS)).select("date", "offenses").checkpoint()
    stats = trailing_stats(series, "offenses", days)
    return stats.where(
        F.col("offenses") > F.col("trailing_mean") + F.lit(sigmas) * F.col("trailing_sd")
    ).select("date", "offenses", "trailing_mean", "trailing_sd")


def rolling_counts(df: DataFrame, by: str = S.AREA, days: int = 28, ts: str = S.TIME) -> DataFrame:
    """Per key and active date: that date's rows and the rows of the trailing ``days`` days."""
    per_day = (
        df.where(F.col(ts).isNotNull())
        .groupBy(by, day_of(ts).alias("date"))
        .agg(F.count(F.lit(1)).alias("offenses_day"))
    )
    w = Window.partitionBy(by).orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return per_day.select(
        by, "date", "offenses_day", F.sum("offenses_day").over(w).cast("bigint").alias(f"offenses_{days}d")
    )


def year_to_date(df: DataFrame, ts: str = S.TIME) -> DataFrame:
    """Rows per active date and the running total since January 1 of that year."""
    daily = daily_counts(df, ts).select("date", "offenses")
    w = Window.partitionBy(F.year("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("date", "offenses", F.sum("offenses").over(w).cast("bigint").alias("year_to_date"))


def monthly_change(df: DataFrame, by: str = S.AREA, ts: str = S.TIME) -> DataFrame:
    """Rows per key and month with the previous calendar month's rows (0 if none)."""
    monthly = (
        df.where(F.col(ts).isNotNull())
        .groupBy(by, month_start(ts).alias("date_month"))
        .agg(F.count(F.lit(1)).alias("offenses"))
    )
    w = Window.partitionBy(by).orderBy("date_month")
    prev = F.when(
        F.lag("date_month").over(w) == F.add_months("date_month", -1), F.lag("offenses").over(w)
    ).otherwise(F.lit(0))
    return monthly.select(by, "date_month", "offenses", prev.cast("bigint").alias("prev_offenses")).withColumn(
        "change", F.col("offenses") - F.col("prev_offenses")
    )


def year_over_year(df: DataFrame, by: str = S.CATEGORY, ts: str = S.TIME) -> DataFrame:
    """Rows per key and year with the previous year's rows and the change in percent."""
    yearly = (
        df.where(F.col(ts).isNotNull())
        .groupBy(by, F.year(ts).alias("year"))
        .agg(F.count(F.lit(1)).alias("offenses"))
    )
    w = Window.partitionBy(by).orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("offenses").over(w)).otherwise(F.lit(0))
    out = yearly.select(by, "year", "offenses", prev.cast("bigint").alias("prev_offenses"))
    pct = F.when(
        F.col("prev_offenses") != 0,
        F.lit(100.0) * (F.col("offenses") - F.col("prev_offenses")) / F.col("prev_offenses"),
    )
    return out.withColumn("pct_change", pct.cast("double"))


def hour_weekday(df: DataFrame, ts: str = S.TIME) -> DataFrame:
    """Rows per (weekday 1=Monday..7=Sunday, hour 0..23); all 168 cells present."""
    counts = (
        df.where(F.col(ts).isNotNull())
        .groupBy((F.weekday(ts) + 1).alias("weekday"), F.hour(ts).alias("hour"))
        .agg(F.count(F.lit(1)).alias("offenses"))
    )
    grid = df.sparkSession.range(7 * 24).select(
        (F.col("id") / 24 + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    return grid.join(counts, ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce("offenses", F.lit(0)).cast("bigint").alias("offenses")
    )


def crime_traffic_by_month(df: DataFrame, ts: str = S.TIME) -> DataFrame:
    """Per month: all rows, rows flagged as crime, rows flagged as traffic."""
    return df.groupBy(month_start(ts).alias("date_month")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_crime") == 1).alias("crimes"),
        F.count_if(F.col("is_traffic") == 1).alias("traffic"),
    )


def category_share_by_year(df: DataFrame, ts: str = S.TIME) -> DataFrame:
    """Each category's share of the year's rows (the year window spans only categories)."""
    counts = (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.year(ts).alias("year"), S.CATEGORY)
        .agg(F.count(F.lit(1)).alias("offenses"))
    )
    total = F.sum("offenses").over(Window.partitionBy("year"))
    return counts.select("year", S.CATEGORY, "offenses", (F.col("offenses") / total).alias("share"))


def reporting_triangle(offenses: DataFrame) -> DataFrame:
    """Offenses per (occurrence month, report month) with the lag in months."""
    return (
        offenses.groupBy(
            month_start("first_occurrence_date").alias("occurred_month"),
            month_start("reported_date").alias("report_month"),
        )
        .agg(F.count(F.lit(1)).alias("offenses"))
        .select(
            "occurred_month",
            "report_month",
            months_between_starts("report_month", "occurred_month").alias("months_later"),
            "offenses",
        )
    )


def late_reports_by_month(offenses: DataFrame, late_days: int = 30) -> DataFrame:
    """Per report month: offenses reported, and those reported over ``late_days`` days late."""
    delay = hours_between("reported_date", "first_occurrence_date")
    return offenses.groupBy(month_start("reported_date").alias("report_month")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(delay > F.lit(late_days * 24.0)).alias("late_reports"),
    )


def report_delay_by_category(offenses: DataFrame) -> DataFrame:
    """Reporting delay in hours per category: mean, max, share within a day, negatives."""
    delay = hours_between("reported_date", "first_occurrence_date")
    d = offenses.select(S.CATEGORY, delay.alias("delay"))
    return d.groupBy(S.CATEGORY).agg(
        F.count(F.lit(1)).alias("offenses"),
        F.avg("delay").alias("mean_delay_hours"),
        F.max("delay").alias("max_delay_hours"),
        (F.count_if((F.col("delay") >= 0) & (F.col("delay") <= 24)) / F.count(F.lit(1))).alias("share_within_24h"),
        F.count_if(F.col("delay") < 0).alias("negative_delays"),
    )


def report_delay_quantiles(offenses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of reporting delay per category.

    ``percentile_approx`` keeps a mergeable summary per category (rank error
    about 1/accuracy), so a dominant category is summarised map-side.
    """
    delay = hours_between("reported_date", "first_occurrence_date")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return offenses.groupBy(S.CATEGORY).agg(q.alias("q")).select(
        S.CATEGORY,
        F.col("q")[0].alias("delay_q50"),
        F.col("q")[1].alias("delay_q90"),
        F.col("q")[2].alias("delay_q99"),
    )
