"""Comparison helpers shared by the tests."""

from __future__ import annotations

import glob
import math
import numbers
import os

import duckdb
import pandas as pd


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL with every Parquet table of ``base_dir`` as a view."""
    con = duckdb.connect()
    for f in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).df()


def frames_equal(a: pd.DataFrame, b: pd.DataFrame, keys: list[str],
                 rel_tol: float | None = None, abs_tol: float = 0.0) -> list[str]:
    """Differences between two result frames, keyed by ``keys``.

    Without ``rel_tol`` values must match exactly (NaN equals NaN, floats
    to 1e-9); with it, numeric columns may differ by ``max(rel_tol * |b|,
    abs_tol)``."""
    problems: list[str] = []
    a = a.sort_values(keys).reset_index(drop=True)
    b = b.sort_values(keys).reset_index(drop=True)
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    for k in keys:
        if not (a[k].astype(str) == b[k].astype(str)).all():
            return [f"keys differ in {k}"]
    for c in b.columns:
        if c in keys:
            continue
        for i, (x, y) in enumerate(zip(a[c], b[c])):
            if _same(x, y, rel_tol, abs_tol):
                continue
            problems.append(f"{c} row {i}: {x!r} != {y!r}")
            if len(problems) > 10:
                return problems
    return problems


def _isnull(v) -> bool:
    # Pandas renders SQL NULL in float columns as NaN, so NaN and NULL
    # compare equal here.
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def _same(x, y, rel_tol, abs_tol) -> bool:
    if _isnull(x) and _isnull(y):
        return True
    if _isnull(x) or _isnull(y):
        return False
    if (isinstance(x, numbers.Number) and isinstance(y, numbers.Number)
            and not isinstance(x, bool)):
        tol = 1e-9 * max(1.0, abs(y))
        if rel_tol is not None:
            tol = max(rel_tol * abs(y), abs_tol)
        return abs(x - y) <= tol
    return x == y
