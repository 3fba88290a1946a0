"""Shared helpers of the test suite: table folders, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

from cohortlens.sources.tables import INPUT_TABLES


def data_dir(scale: str) -> str:
    """The folder of one scale (``sf0.001``, ``sf0.01``, ``odd``) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_with_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (float, decimal.Decimal)):
        return ("num", round(float(v), 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    return ("v", v)


def normalized_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]):
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    idx = [names.index(c.lower()) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def diff_rows(spark_rows, sql_rows_, limit: int = 5) -> str:
    a, b = normalized_rows(spark_rows), normalized_rows(sql_rows_)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    lines = [f"spark rows {sum(a.values())}, sql rows {sum(b.values())}"]
    lines += [f"  only spark: {r}" for r in list(only_a)[:limit]]
    lines += [f"  only sql:   {r}" for r in list(only_b)[:limit]]
    return "\n".join(lines)
