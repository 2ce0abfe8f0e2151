"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

from tests.conftest import TABLES


def duck(sf_dir: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)


def rows_of_duck(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns] if columns else list(range(len(names)))
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql, columns=None, rel_tol=1e-6):
    got = rows_of_spark(df, columns)
    want = rows_of_duck(con, sql, columns or df.columns)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a == b, (g, w)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
