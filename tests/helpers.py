"""Comparison helpers for the tests: DuckDB reference runs and row matching."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


class Rows:
    """Column names and row tuples, with None and NaN kept apart."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]

    def __len__(self):
        return len(self.rows)

    def col(self, name: str) -> list:
        i = self.columns.index(name)
        return [r[i] for r in self.rows]

    def dicts(self) -> list[dict]:
        return [dict(zip(self.columns, r)) for r in self.rows]


def duck_connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in sorted(os.listdir(tables_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con


def duck(tables_dir: str, sql: str) -> Rows:
    """Run DuckDB SQL over views named as the Parquet tables of a folder."""
    con = duck_connect(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Rows(cols, cur.fetchall())


def spark_rows(df) -> Rows:
    return Rows(df.columns, [tuple(r) for r in df.collect()])


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a) or isinstance(b, float) and math.isnan(b):
        return isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b)
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def sort_key(row, idx):
    return tuple((row[i] is None, str(row[i])) for i in idx)


def assert_same_rows(actual: Rows, expected: Rows, key: list[str], rel=1e-9):
    """Equal as multisets of rows, matched by key; floats within ``rel``."""
    assert actual.columns == expected.columns, (actual.columns, expected.columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    idx = [actual.columns.index(k) for k in key]
    a_rows = sorted((tuple(_norm(v) for v in r) for r in actual.rows), key=lambda r: sort_key(r, idx))
    e_rows = sorted((tuple(_norm(v) for v in r) for r in expected.rows), key=lambda r: sort_key(r, idx))
    for ra, re_ in zip(a_rows, e_rows):
        for col, x, y in zip(actual.columns, ra, re_):
            assert _close(x, y, rel), f"{col}: {x!r} != {y!r} in row {ra} vs {re_}"
