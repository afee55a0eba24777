"""Comparison helpers: a Spark result against DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

REPORT_TABLES = ("market_report", "intl_report", "report_batches")


def duck_rows(sql: str, sf_dir: str, extra_views: dict | None = None):
    con = duckdb.connect()
    for name in REPORT_TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, df in (extra_views or {}).items():
        con.register(name, df)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{v:.6g}"))
        else:
            out.append((0, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False, rel=1e-9):
    """Compare two lists of row tuples as multisets (or in order), floats within tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v, rel=rel), f"row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"


def assert_matches_sql(df, sql: str, sf_dir: str, ordered: bool = False, rel=1e-9):
    cols, expected = duck_rows(sql, sf_dir)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, ordered=ordered, rel=rel)
