"""Strict parsing of the extract's month-first, 12-hour time text.

Accepted layout: ``M/d/yyyy h:mm:ss AM`` -- month, day and hour with one or
two digits, minutes and seconds with two, a four-digit year and AM or PM in
capitals.  The hour runs 1 to 12.  Anything else -- NULL, blank text, ISO
text, missing seconds, hour 13, impossible dates such as 2/30 -- gives NULL,
never an error and never a rolled-over date.

The result is a zone-less ``timestamp_ntz`` built with
``try_make_timestamp_ntz`` from the text's parts, so the session time zone
and daylight-saving gaps never move a wall-clock time.  Spark's pattern
parser is not used because it accepts lower-case am/pm and three-digit
months, and yields a zoned timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The accepted text layout, anchored: M/d/yyyy h:mm:ss AM|PM.
TIME_TEXT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AP]M\z"


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_text(c: str | Column) -> Column:
    """Parse ``M/d/yyyy h:mm:ss AM`` text into ``timestamp_ntz``; bad text is NULL.

    One anchored ``rlike`` (its pattern is compiled once per task) checks the
    layout; the parts are then cut out with ``substring_index``, which needs
    no regular expression, and assembled with ``try_make_timestamp_ntz``.
    """
    text = _as_column(c)
    date_part = F.substring_index(text, " ", 1)
    clock = F.substring_index(F.substring_index(text, " ", 2), " ", -1)
    month = F.substring_index(date_part, "/", 1).try_cast("int")
    day = F.substring_index(F.substring_index(date_part, "/", 2), "/", -1).try_cast("int")
    year = F.substring_index(date_part, "/", -1).try_cast("int")
    hour12 = F.substring_index(clock, ":", 1).try_cast("int")
    minute = F.substring_index(F.substring_index(clock, ":", 2), ":", -1).try_cast("int")
    second = F.substring_index(clock, ":", -1).try_cast("int")
    pm = F.substring_index(text, " ", -1) == F.lit("PM")
    hour24 = F.pmod(hour12, F.lit(12)) + F.when(pm, 12).otherwise(0)
    valid = (
        text.rlike(TIME_TEXT_PATTERN)
        & hour12.between(1, 12)
        & (minute <= 59)
        & (second <= 59)
    )
    return F.when(
        valid,
        F.try_make_timestamp_ntz(year, month, day, hour24, minute, second.cast("decimal(16,6)")),
    ).cast(T.TimestampNTZType())


def to_wall_clock(c: str | Column, data_type: T.DataType) -> Column:
    """Parse a text time column; a column that already holds times passes through."""
    col = _as_column(c)
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return col
    return parse_time_text(col)
