"""Run reference SQL with DuckDB over the source tables and compare row multisets with Spark."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

SOURCE_TABLES = (
    "bonus_ranks",
    "bonus_users",
    "bonus_outbox",
    "user_docs",
    "restaurant_docs",
    "order_docs",
    "api_couriers",
    "api_deliveries",
    "api_pages",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value.normalize()
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    left, right = as_multiset(spark_rows), as_multiset(sql_rows)
    only_spark = list((left - right).elements())[:limit]
    only_sql = list((right - left).elements())[:limit]
    return f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"
