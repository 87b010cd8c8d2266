"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "places", "product_groups", "product_categories", "suppliers", "products", "customers",
    "opening_stock", "purchase_orders", "stock_counts", "shipped_lines", "order_lines",
]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", decimal.Decimal(v).normalize())
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    return ("s", v)


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) if v is not None else None for v in r) for r in rows), key=_key)


def oracle_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    try:
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def assert_matches(df, data_dir: str, sql: str):
    cols, expected = oracle_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    a, b = normalise(got), normalise(expected)
    if a != b:
        missing = [r for r in b if r not in a][:5]
        extra = [r for r in a if r not in b][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; missing {missing}; extra {extra}")
