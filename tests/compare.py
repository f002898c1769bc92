"""Helpers comparing Spark results with the same results stated in SQL and run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("offense_reports", "offense_revisions", "offense_codes", "neighborhoods")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return 0.0 if v == 0.0 else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _shape(row: tuple) -> tuple:
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _floats(row: tuple) -> tuple:
    return tuple(v for v in row if isinstance(v, float))


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    """Same columns and the same multiset of rows; doubles equal to 1e-9 relative."""
    names, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [n.lower() for n in names], (spark_df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    got_shapes, want_shapes = Counter(map(_shape, got)), Counter(map(_shape, want))
    missing, extra = want_shapes - got_shapes, got_shapes - want_shapes
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
    groups: dict[tuple, list[list[tuple]]] = {}
    for rows, slot in ((got, 0), (want, 1)):
        for r in rows:
            groups.setdefault(_shape(r), [[], []])[slot].append(_floats(r))
    for shape, (g, w) in groups.items():
        for a, b in zip(sorted(g), sorted(w)):
            assert _close(a, b), f"values differ for {shape}: {a} vs {b}"
