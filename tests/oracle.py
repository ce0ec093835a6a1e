"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("loan_file", "status_updates", "principal_ledger", "loans", "borrowers", "scores", "recovery_payments", "score_runs")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or (not isinstance(v, (list, tuple, dict)) and pd.isna(v)):
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10] if len(str(v)) >= 10 and str(v)[4] == "-" else str(v)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.astype(object).itertuples(index=False)]


def same(a, b, tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def key(r):
    return tuple((x is None, f"{x:.9g}" if isinstance(x, float) else str(x)) for x in r)


def assert_matches(got: pd.DataFrame, want: pd.DataFrame, ordered: bool = True, tol: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), (len(g), len(w))
    if not ordered:
        g, w = sorted(g, key=key), sorted(w, key=key)
    for i, (x, y) in enumerate(zip(g, w)):
        assert all(same(a, b, tol) for a, b in zip(x, y)), (i, x, y)
