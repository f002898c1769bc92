"""Column expressions shared by the operators (all built from Spark built-ins)."""

from blotter.functions.geo import bad_location, grid_cell, planar_distance
from blotter.functions.keys import slug_key
from blotter.functions.periods import (
    day_of,
    hours_between,
    month_label,
    month_start,
    months_between_starts,
    year_label,
    year_start,
)
from blotter.functions.sampling import keyed_choice, keyed_uniform
from blotter.functions.timestamps import TIME_TEXT_PATTERN, parse_time_text, to_wall_clock

__all__ = [
    "TIME_TEXT_PATTERN",
    "bad_location",
    "day_of",
    "grid_cell",
    "hours_between",
    "keyed_choice",
    "keyed_uniform",
    "month_label",
    "month_start",
    "months_between_starts",
    "parse_time_text",
    "planar_distance",
    "slug_key",
    "to_wall_clock",
    "year_label",
    "year_start",
]
