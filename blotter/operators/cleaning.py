"""Cleaning operators: drop, pick numeric columns, impute means, fill, parse times.

``clean_incidents`` chains them into the cleaning job's transformation:
twenty raw columns in, twelve cleaned columns out, one row per input row.
Everything is lazy: column means enter the plan as scalar subqueries, so
Catalyst runs only the ones a query reads; the rest is a projection fused
into whole-stage code.  ``fit_means`` / ``apply_means`` remain for callers
that want the fill values themselves (the cleaning job reports them).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schema as S
from blotter.functions.timestamps import to_wall_clock

# Spark types imputed by default: 32-bit integers and floating point.  The
# 64-bit identifier columns are left alone.
DEFAULT_NUMERIC_TYPES: tuple[type[T.DataType], ...] = (
    T.IntegerType,
    T.FloatType,
    T.DoubleType,
)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns; repeated or absent names are harmless."""
    return df.drop(*dict.fromkeys(names))


def select_numeric_columns(
    df: DataFrame, types: Sequence[type[T.DataType]] = DEFAULT_NUMERIC_TYPES
) -> list[str]:
    """Names of the columns whose type is one of ``types``, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, tuple(types))]


def _valid(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def fit_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Mean of each column over its non-NULL, non-NaN values, in one aggregate job.

    Raises ``ValueError`` naming a column that has no valid value at all.
    """
    if not columns:
        return {}
    row = df.agg(
        *[F.avg(F.when(_valid(df, c), F.col(c))).alias(c) for c in columns]
    ).first()
    means = {c: row[c] for c in columns}
    empty = [c for c, v in means.items() if v is None]
    if empty:
        raise ValueError(f"cannot impute columns with no valid value: {', '.join(empty)}")
    return means


def apply_means(df: DataFrame, means: dict[str, float]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with the fitted means, keeping types.

    Integer columns take the mean truncated toward zero.
    """
    replacements = {}
    for name, mean in means.items():
        dtype = df.schema[name].dataType
        if isinstance(dtype, _INTEGRAL):
            fill = F.lit(int(math.trunc(mean))).cast(dtype)
        else:
            fill = F.lit(float(mean)).cast(dtype)
        replacements[name] = F.when(_valid(df, name), F.col(name)).otherwise(fill).alias(name)
    return df.select(*[replacements.get(n, F.col(n)) for n in df.columns])


def lazy_means(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Per column, a scalar subquery holding its fill value (mean over valid values).

    Integer columns get the mean truncated toward zero.  Nothing runs until a
    query uses the value, and Catalyst drops the subquery of any column the
    query never reads, so a report that needs no imputed column pays nothing.
    A column with no valid value raises an error naming it when a row needs it.
    """
    fills: dict[str, Column] = {}
    for name in columns:
        dtype = df.schema[name].dataType
        mean = df.agg(F.avg(F.when(_valid(df, name), F.col(name))).cast(dtype).alias(name)).scalar()
        missing = F.raise_error(F.lit(f"cannot impute column with no valid value: {name}")).cast(dtype)
        fills[name] = F.coalesce(mean, missing)
    return fills


def impute_mean(df: DataFrame, columns: Sequence[str] | None = None, rows: Column | None = None) -> DataFrame:
    """Fill NULL/NaN in numeric columns with the column mean (like ``pyspark.ml`` Imputer).

    ``columns`` defaults to every int, float and double column; integer means
    are truncated toward zero and each column keeps its type.  The means are
    scalar subqueries of the same plan (see :func:`lazy_means`), so the fill
    stays lazy.  Imputing the output again changes nothing.  With ``rows`` only
    the rows that meet it are returned; the means are those of all rows.
    """
    cols = list(columns) if columns is not None else select_numeric_columns(df)
    fills = lazy_means(df, cols)
    kept = df if rows is None else df.where(rows)
    return kept.select(
        *[
            F.when(_valid(df, n), F.col(n)).otherwise(fills[n]).alias(n) if n in fills else F.col(n)
            for n in df.columns
        ]
    )


def fill_constant(df: DataFrame, column: str, value) -> DataFrame:
    """Replace NULL in ``column`` with a constant of the column's type."""
    dtype = df.schema[column].dataType
    filled = F.coalesce(F.col(column), F.lit(value).cast(dtype)).alias(column)
    return df.select(*[filled if n == column else F.col(n) for n in df.columns])


def parse_timestamps(df: DataFrame, columns: Sequence[str] = tuple(S.TIME_COLUMNS)) -> DataFrame:
    """Parse month-first 12-hour time text into ``timestamp_ntz``; bad text becomes NULL.

    Columns that already hold timestamps pass through unchanged.
    """
    wanted = set(columns)
    out = []
    for f in df.schema.fields:
        if f.name in wanted:
            out.append(to_wall_clock(f.name, f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def clean_incidents(raw: DataFrame, keep: Sequence[str] = (), rows: Column | None = None) -> DataFrame:
    """The cleaning transformation: drop, impute, fill neighborhood, parse times.

    Output has the twelve cleaned columns (plus any ``keep`` columns, e.g. a
    key kept for sampling) and one row per input row, or per input row that meets
    ``rows``, a condition on the raw columns.
    """
    dropped = [c for c in S.CLEAN_DROPPED if c not in keep]
    df = drop_columns(raw, dropped)
    df = impute_mean(df, [c for c in select_numeric_columns(df) if c not in keep], rows)
    if S.AREA in df.columns:
        df = fill_constant(df, S.AREA, S.NEIGHBORHOOD_FILL)
    df = parse_timestamps(df, [c for c in ("first_occurrence_date", "reported_date") if c in df.columns])
    order = list(keep) + [c for c in S.CLEAN_COLUMNS if c in df.columns]
    return df.select(*order)
