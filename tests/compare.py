"""Comparing a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "categories", "shippers", "suppliers", "customers", "customer_demographics", "customer_customer_demo",
    "employees", "employee_territories", "territories", "products", "order_headers", "order_details",
    "product_costs",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return con.execute(sql).fetchall()


def multiset_diff(a: list[tuple], b: list[tuple], places: int = 6) -> tuple[Counter, Counter]:
    ca = Counter(tuple(_norm(v, places) for v in r) for r in a)
    cb = Counter(tuple(_norm(v, places) for v in r) for r in b)
    return ca - cb, cb - ca
