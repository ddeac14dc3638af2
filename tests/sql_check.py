"""Compare Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duckdb_over(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(location)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{location}/{f}')")
    return con


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _plain(v.item())
    return v


def _key(row):
    return tuple("<f>" if isinstance(v, float) else (v is None, str(v)) for v in row)


def assert_same_rows(actual, expected, rel=1e-9, abs_=1e-9):
    """Multiset equality; doubles compare with a tolerance for summation order."""
    a = sorted((tuple(_plain(v) for v in r) for r in actual), key=lambda r: (_key(r), str(r)))
    b = sorted((tuple(_plain(v) for v in r) for r in expected), key=lambda r: (_key(r), str(r)))
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, (x, y)
                if math.isnan(u) and math.isnan(v):
                    continue
                assert math.isclose(u, v, rel_tol=rel, abs_tol=abs_), (x, y)
            else:
                assert u == v, (x, y)
