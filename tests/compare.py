"""Compare a Spark DataFrame with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("order_lines", "till_reports", "order_feed", "stores", "products", "orders", "customer", "lineitem", "events")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, float) else (False, "f", x) for x in row)


def rows_equal(spark_rows, duck_rows, digits: int = 9, ordered: bool = False):
    a = [tuple(_norm(v, 17) for v in r) for r in spark_rows]
    b = [tuple(_norm(v, 17) for v in r) for r in duck_rows]
    if not ordered:
        a.sort(key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
        b.sort(key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    return a, b


def assert_same(df, sql: str, data_dir: str, digits: int = 6, ordered: bool = False):
    con = duck(data_dir)
    rel = con.sql(sql)
    duck_cols = rel.columns
    assert list(df.columns) == list(duck_cols), (df.columns, duck_cols)
    expected = rel.fetchall()
    got = [tuple(r) for r in df.collect()]
    a, b = rows_equal(got, expected, digits, ordered)
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if not _close_rows(x, y)]
    assert not bad, bad[:5]


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-8, abs_tol=1e-9)
    return x == y


def _close_rows(x, y) -> bool:
    return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
