"""Filters and sampling for the map view.

Filters are plain column comparisons, so Catalyst pushes them into the
Parquet scan.  Sampling always comes after filtering (Spark does not move a
filter below a ``Sample``).  The size tier of ``sample_by_size`` comes from
a bounded count that stops after ``high + 1`` rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import schema as S
from blotter.functions.sampling import keyed_choice

ALL = "All"
MAP_COLUMNS = [S.CATEGORY, S.LON, S.LAT, S.AREA, S.VICTIMS]


def _on(value) -> bool:
    return value is not None and value != ALL


def filter_incidents(
    df: DataFrame,
    neighborhood: str | None = None,
    category: str | None = None,
    min_victims: int | None = None,
) -> DataFrame:
    """AND of the active filters; ``None``/``"All"`` (or ``-1`` for victims) turns one off.

    Exact text match for neighborhood and category; ``victim_count >= n``.  A
    NULL in a filtered column fails an active filter.
    """
    conds = []
    if _on(neighborhood):
        conds.append(F.col(S.AREA) == F.lit(neighborhood))
    if _on(category):
        conds.append(F.col(S.CATEGORY) == F.lit(category))
    if min_victims is not None and min_victims != -1:
        conds.append(F.col(S.VICTIMS) >= F.lit(int(min_victims)))
    if not conds:
        return df
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return df.where(cond)


def raw_filter(neighborhood: str | None = None, min_victims: int | None = None) -> Column:
    """Raw rows that can pass these filters once missing values are filled.

    A filter on a filled column does not reach the Parquet scan; this one does.
    """
    cond = F.lit(True)
    if _on(neighborhood):
        same = F.col(S.AREA) == F.lit(neighborhood)
        cond = cond & (same | F.col(S.AREA).isNull() if neighborhood == S.NEIGHBORHOOD_FILL else same)
    if min_victims is not None and min_victims != -1:
        cond = cond & ((F.col(S.VICTIMS) >= F.lit(int(min_victims))) | F.col(S.VICTIMS).isNull())
    return cond


def sample_fraction(
    df: DataFrame, fraction: float, seed: int = 42, key: str | list[str] | None = None
) -> DataFrame:
    """Bernoulli sample without replacement.

    With ``key`` the choice is made per distinct key value from a hash of the
    seed and the key, so it ignores partitioning and keeps all rows of a key
    together; without it, Spark's per-row ``sample``.
    """
    if fraction >= 1.0:
        return df
    if key is None:
        return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)
    keys = [key] if isinstance(key, str) else list(key)
    return df.where(keyed_choice(fraction, seed, *keys))


def stratified_sample(
    df: DataFrame,
    by: str,
    fractions: Mapping[str | None, float],
    default: float,
    seed: int = 42,
    key: str = "offense_id",
) -> DataFrame:
    """Keyed sample with a rate per value of ``by`` (``None`` keys the NULL stratum).

    Each distinct (``by``, ``key``) pair is chosen independently; the rate is
    a literal CASE expression, so no lookup join is needed.
    """
    rate = None
    for value, frac in fractions.items():
        test = F.col(by).isNull() if value is None else (F.col(by) == F.lit(value))
        rate = F.when(test, F.lit(float(frac))) if rate is None else rate.when(test, F.lit(float(frac)))
    rate = F.lit(float(default)) if rate is None else rate.otherwise(F.lit(float(default)))
    return df.where(keyed_choice(rate, seed, by, key))


def size_tier_fraction(size: int, low: int = 20_000, high: int = 30_000) -> float:
    """All rows under ``low``; 50% from ``low`` to ``high`` inclusive; 1% above ``high``."""
    if size > high:
        return 0.01
    if size < low:
        return 1.0
    return 0.5


def sample_by_size(
    df: DataFrame,
    seed: int = 42,
    key: str | None = None,
    size: int | None = None,
    low: int = 20_000,
    high: int = 30_000,
) -> DataFrame:
    """Thin ``df`` by a rate fixed by its size (or the given ``size``)."""
    n = size if size is not None else df.limit(high + 1).count()
    return sample_fraction(df, size_tier_fraction(n, low, high), seed, key)


def map_points(
    df: DataFrame,
    neighborhood: str | None = ALL,
    category: str | None = ALL,
    min_victims: int | None = 0,
    basis: str = "input",
    seed: int = 42,
    key: str | None = None,
    size: int | None = None,
    low: int = 20_000,
    high: int = 30_000,
) -> DataFrame:
    """Filter, thin by the size tier and keep the five columns the map plots.

    With ``basis="input"`` the tier follows the unfiltered table's size, as
    the dashboard does; ``basis="filtered"`` uses the filtered size instead.
    """
    filtered = filter_incidents(df, neighborhood, category, min_victims)
    if size is None:
        probe = df if basis == "input" else filtered
        size = probe.limit(high + 1).count()
    kept = sample_by_size(filtered, seed=seed, key=key, size=size, low=low, high=high)
    return kept.select(*MAP_COLUMNS)
