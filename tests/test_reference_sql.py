"""Every query with reference SQL returns exactly what DuckDB computes from
the same tables (as multisets, floats within 1e-6)."""

from __future__ import annotations

import os

import pytest

from stridelog import oracle_sql
from stridelog.plans import refresh, report

from .frames import diff_frames, duckdb_result

SQL = oracle_sql.by_query()


def _job(name):
    return getattr(report, name, None) or getattr(refresh, name)


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(base, "sf0.001")]
    odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(base, "odd")):
        out.append(os.path.join(base, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", _folders(), ids=lambda p: os.path.basename(p))
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    got = _job(name)(spark, folder).toPandas()
    want = duckdb_result(SQL[name], folder)
    assert list(got.columns) == list(want.columns)
    problem = diff_frames(got, want)
    assert problem is None, problem
