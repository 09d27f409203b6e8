"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("listings", "territories", "scrape_runs", "run_items"):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same(df, sql: str, data_dir: str, ordered: bool = False):
    """Same column names, same multiset of rows (or same sequence if ``ordered``)."""
    spark_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, duck = duck_rows(sql, data_dir)
    duck = [tuple(_norm(v) for v in r) for r in duck]
    assert list(df.columns) == cols, (df.columns, cols)
    assert len(spark_rows) == len(duck), (len(spark_rows), len(duck))
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        duck = sorted(duck, key=_key)
    for i, (a, b) in enumerate(zip(spark_rows, duck)):
        assert len(a) == len(b)
        assert all(_close(x, y) for x, y in zip(a, b)), (i, a, b)
