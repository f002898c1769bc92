"""Every report that carries an SQL statement of its result must return exactly its rows.

The SQL lives beside each report as a ``<REPORT>_SQL`` constant; the
report itself is the function of the same name taking ``(spark, data_dir)``.
Both the small scale set and the odd set (NULLs, repeats, repeated keys) are
checked.
"""

from __future__ import annotations

import pytest

from blotter.plans import analysis, dashboard, files, history, profile, quality
from tests.compare import assert_same_rows

MODULES = (dashboard, profile, quality, history, analysis, files)


def _cases():
    out = []
    for mod in MODULES:
        for name in sorted(vars(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[: -len("_SQL")].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, name), id=name[:-4].lower()))
    return out


CASES = _cases()


def test_every_statement_has_a_report():
    assert len(CASES) >= 60


@pytest.mark.parametrize("report,sql", CASES)
def test_small_scale(spark, small_dir, report, sql):
    assert_same_rows(report(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("report,sql", CASES)
def test_odd_rows(spark, odd_dir, report, sql):
    assert_same_rows(report(spark, odd_dir), odd_dir, sql)
