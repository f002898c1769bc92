"""Spatial expressions: grid cells, distances and location checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precise decimal form of a coordinate: twelve decimals cover the extract's
# six-decimal degrees exactly, so cell boundaries are not blurred by
# binary floating point (``-101.26 / 0.01`` is not exactly ``-10126``).
_DEGREE_DECIMAL = "decimal(24,12)"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grid_cell(c: str | Column, cell_size: str = "0.01") -> Column:
    """``floor(value / cell_size)`` as an int, computed on the decimal value."""
    return F.floor(_c(c).cast(_DEGREE_DECIMAL) / F.lit(cell_size).cast(_DEGREE_DECIMAL)).cast("int")


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance in the coordinates' own units."""
    return F.sqrt((x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2))


def bad_location(lon: str | Column = "geo_lon", lat: str | Column = "geo_lat") -> Column:
    """NaN in either coordinate, or both exactly 0.0 (NULL-safe, never NULL)."""
    lo, la = _c(lon), _c(lat)
    nan = F.coalesce(F.isnan(lo), F.lit(False)) | F.coalesce(F.isnan(la), F.lit(False))
    zero = F.coalesce((lo == 0.0) & (la == 0.0), F.lit(False))
    return nan | zero
