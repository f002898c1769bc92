"""Calendar buckets and labels of a wall-clock time.

Aggregations group on compact date values (``date_day``, ``date_month``,
``year``) and format labels only after the aggregate, so the hash
aggregation works on fixed-width keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: str | Column) -> Column:
    """Calendar date of a time."""
    return F.to_date(_c(ts))


def month_start(ts: str | Column) -> Column:
    """First day of the time's month, as a DATE."""
    return F.trunc(F.to_date(_c(ts)), "month")


def year_start(ts: str | Column) -> Column:
    """First day of the time's year, as a DATE."""
    return F.trunc(F.to_date(_c(ts)), "year")


def month_label(date_col: str | Column) -> Column:
    """Year, hyphen and unpadded month number, e.g. ``2021-3``."""
    return F.date_format(_c(date_col), "yyyy-M")


def year_label(date_col: str | Column) -> Column:
    """Four-digit year text, e.g. ``2021``."""
    return F.date_format(_c(date_col), "yyyy")


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both month starts)."""
    a, b = _c(later), _c(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact hours from ``earlier`` to ``later`` (seconds / 3600, may be negative)."""
    micros = F.timestamp_diff("MICROSECOND", _c(earlier), _c(later))
    return micros / F.lit(3_600_000_000.0)
