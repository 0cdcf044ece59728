"""Comparing a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import math

import pandas as pd

TABLES = ["athletes", "feed_pages", "activity_rows", "activity_details", "gear_catalog", "gear_periods",
          "gear_retirements", "athlete_goals", "sport_types"]


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def diff_frames(got: pd.DataFrame, want: pd.DataFrame, columns: list[str] | None = None) -> str | None:
    """None when equal as multisets (floats within 1e-6), else a description."""
    columns = columns or list(want.columns)
    missing = [c for c in columns if c not in got.columns]
    if missing:
        return f"missing columns {missing}"
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    g, w = normalized_rows(got, columns), normalized_rows(want, columns)
    for i, (a, b) in enumerate(zip(g, w)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            return f"row {i} differs: {a} != {b}"
    return None
