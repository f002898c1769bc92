"""Dashboard aggregates: time series, breakdowns, timelines, distributions, matrix.

Every aggregate is a partial + final hash aggregation around one shuffle on
its (small) group key, so a hot key such as the busiest neighborhood is
collapsed map-side before it reaches the exchange.  Two measures exist:
``"incidents"`` counts rows, ``"victims"`` sums ``victim_count``.  Sorts run
last, on the aggregated rows only.  Labels are formatted after grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import schema as S
from blotter.functions.periods import day_of, month_label, month_start, year_label, year_start

MEASURES = ("incidents", "victims")
GRAINS = ("day", "month", "year")


def measure_expr(measure: str, victims: str = S.VICTIMS) -> Column:
    """Row count (``incidents``) or victim total (``victims``), both bigint."""
    if measure == "incidents":
        return F.count(F.lit(1))
    if measure == "victims":
        return F.sum(F.col(victims)).cast("bigint")
    raise ValueError(f"unknown measure {measure!r}; expected one of {MEASURES}")


def time_series(
    df: DataFrame, grain: str = "day", measure: str = "incidents", ts: str = S.TIME
) -> DataFrame:
    """Measure per calendar period of ``ts``: ``date``, ``count``.

    ``day`` labels are DATEs; ``month`` labels are text such as ``2021-3``
    and ``year`` labels text such as ``2021``.  Rows with a NULL time form one
    NULL row; empty periods are absent.  Ordered by period start.
    """
    bucket = {"day": day_of, "month": month_start, "year": year_start}.get(grain)
    if bucket is None:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    agg = df.groupBy(bucket(ts).alias("period")).agg(measure_expr(measure).alias("count"))
    if grain == "day":
        label = F.col("period")
    elif grain == "month":
        label = month_label("period")
    else:
        label = year_label("period")
    return agg.orderBy("period").select(label.alias("date"), "count")


def breakdown(df: DataFrame, by: str, measure: str = "incidents") -> DataFrame:
    """Measure per value of ``by``: ``<by>``, ``count``; largest first, ties by key."""
    return (
        df.groupBy(by)
        .agg(measure_expr(measure).alias("count"))
        .orderBy(F.col("count").desc(), F.col(by).asc())
    )


def timeline(
    df: DataFrame, by: str = S.AREA, measure: str = "incidents", ts: str = S.TIME
) -> DataFrame:
    """Measure per month of ``ts`` and value of ``by``: ``<by>, count_crimes, date_month``.

    The row-count timeline is ordered by month, then key; the victim
    timeline by key, then month (as the animated map consumes them).
    """
    agg = df.groupBy(month_start(ts).alias("date_month"), F.col(by)).agg(
        measure_expr(measure).alias("count_crimes")
    )
    order = ["date_month", by] if measure == "incidents" else [by, "date_month"]
    return agg.orderBy(*order).select(by, "count_crimes", "date_month")


def value_counts(
    df: DataFrame, column: str = S.VICTIMS, value_name: str = "num_victims", count_name: str = "num_crimes"
) -> DataFrame:
    """Rows per distinct value; commonest first, ties by value ascending."""
    return (
        df.groupBy(F.col(column).alias(value_name))
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(value_name).asc())
    )


def pair_counts(
    df: DataFrame, rows: str = S.CATEGORY, columns: str = S.AREA, count_name: str = "count_crimes"
) -> DataFrame:
    """Rows per observed (``rows``, ``columns``) pair: the long form of a crosstab."""
    return df.groupBy(rows, columns).agg(F.count(F.lit(1)).alias(count_name))


def crosstab(
    df: DataFrame,
    rows: str = S.CATEGORY,
    columns: str = S.AREA,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """A row per ``rows`` value and a column per ``columns`` value; empty cells 0.

    Pass ``values`` to skip the distinct-value discovery job; without it the
    pivot's columns come from the data, however many there are.
    A NULL column key becomes a column named ``null``; names that differ only
    in case are numbered (``b``, ``B_2``), so the table can be written.  For very wide keys use
    :func:`pair_counts` instead.
    """
    if values is None:
        values = [row[0] for row in df.select(columns).distinct().orderBy(columns).collect()]
    out = df.groupBy(rows).pivot(columns, list(values)).agg(F.count(F.lit(1)))
    # Keys that differ only in case give column names that Spark's
    # case-insensitive resolution cannot tell apart, so fill by position.
    names = out.columns
    by_place = [f"_c{i}" for i in range(len(names))]
    return out.toDF(*by_place).fillna(0, by_place[1:]).toDF(*_distinct_names(names))


def _distinct_names(names: Sequence[str]) -> list[str]:
    """The names, numbered from the second on where they differ only in case, so that any sink takes them."""
    taken: set[str] = set()
    out = []
    for name in names:
        free, number = name, 2
        while free.lower() in taken or (free != name and free in names):
            free, number = f"{name}_{number}", number + 1
        taken.add(free.lower())
        out.append(free)
    return out


def with_date_parts(df: DataFrame, ts: str = S.TIME) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` (day of month) of ``ts``."""
    return df.select(
        "*",
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
    )


def with_period_labels(df: DataFrame, ts: str = S.TIME) -> DataFrame:
    """Add ``date_day``, ``date_month``, ``month_label`` and ``year_label`` of ``ts``."""
    return df.select(
        "*",
        day_of(ts).alias("date_day"),
        month_start(ts).alias("date_month"),
        month_label(F.col(ts)).alias("month_label"),
        year_label(F.col(ts)).alias("year_label"),
    )
