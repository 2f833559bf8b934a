"""Cross-checking helpers: run a DuckDB statement over the same Parquet tables
and compare its rows with a Spark result."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        v = _norm(v)
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)):
            out.append((1, round(float(v), 6)))
        else:
            out.append((2, str(v)))
    return out


def rows_of(df: pd.DataFrame, columns: list) -> list:
    records = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(records, key=_sort_key)


def assert_same(spark_df, expected: pd.DataFrame, columns: list | None = None,
                rel: float = 1e-9, abs_tol: dict | None = None, max_report: int = 5):
    """Rows of ``spark_df`` equal ``expected`` as multisets, floats within
    ``rel`` relative tolerance (or the absolute tolerance given per column)."""
    abs_tol = abs_tol or {}
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    assert set(columns) <= set(expected.columns), (columns, list(expected.columns))
    a = rows_of(got, columns)
    b = rows_of(expected, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = []
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if x is None or y is None:
                ok = x is None and y is None
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                tol = abs_tol.get(c)
                if tol is not None:
                    ok = abs(float(x) - float(y)) <= tol
                else:
                    ok = math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12) or (
                        math.isinf(float(x)) and float(x) == float(y))
            else:
                ok = x == y
            if not ok:
                bad.append((c, ra, rb))
                break
        if len(bad) >= max_report:
            break
    assert not bad, "mismatches:\n" + "\n".join(f"{c}: {x} vs {y}" for c, x, y in bad)
