"""Keyed, repeatable sampling expressions.

A row's fate depends only on the seed and its key values, never on
partitioning or row order: the key is hashed with ``xxhash64`` (JVM-side,
inside whole-stage codegen) and mapped to a uniform number in [0, 1).
Keeping rows whose number lies below the fraction gives a Bernoulli sample
per distinct key; a smaller fraction gives a subset of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def keyed_uniform(seed: int, *keys: str | Column) -> Column:
    """Uniform number in [0, 1) determined by ``seed`` and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_POW_53)


def keyed_choice(fraction: float | Column, seed: int, *keys: str | Column) -> Column:
    """True for keys chosen with probability ``fraction`` (a number or a column)."""
    frac = fraction if isinstance(fraction, Column) else F.lit(float(fraction))
    return keyed_uniform(seed, *keys) < frac
