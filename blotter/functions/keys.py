"""Key normalisation for slug-like identifiers (neighborhoods, categories)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slug_key(c: str | Column) -> Column:
    """Trim surrounding white space, lower-case, and turn inner space runs into one hyphen."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), r"\s+", "-")
