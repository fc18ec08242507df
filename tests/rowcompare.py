"""Comparing Spark results with DuckDB results in tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("edge_lines", "dump_pages", "page_xml", "rank_lines", "rank_runs", "part", "lineitem")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple(
        (1, round(x + 1e-11, 6)) if isinstance(x, float) and not math.isnan(x) else (0, repr(x)) for x in row
    )


def assert_same_rows(actual, expected, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Multiset equality with float tolerance."""
    a = sorted((_norm(tuple(r)) for r in actual), key=_key)
    e = sorted((_norm(tuple(r)) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {x} vs {y}"
        for u, w in zip(x, y):
            if isinstance(u, float) or isinstance(w, float):
                assert u is not None and w is not None, f"row {i}: {x} != {y}"
                assert math.isclose(float(u), float(w), rel_tol=rel, abs_tol=abs_tol), f"row {i}: {x} != {y}"
            else:
                assert u == w, f"row {i}: {x!r} != {y!r}"
