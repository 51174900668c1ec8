"""Compare a Spark DataFrame with a DuckDB query over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pandas as pd

TABLES = [
    "organizations", "products", "recipe_items", "suppliers", "purchase_orders",
    "purchase_order_lines", "ledger_events", "stock_requests", "webhook_deliveries",
    "csv_uploads", "order_requests", "catalog_changes", "audit_log",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    cols = df.columns
    return sorted(
        (tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr
    )


def rows_of_duck(con, sql: str, cols: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in data), key=repr)


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    a, b = pd.Series(spark_rows, dtype=object), pd.Series(duck_rows, dtype=object)
    sa, sb = set(map(repr, spark_rows)), set(map(repr, duck_rows))
    only_a = [r for r in map(repr, spark_rows) if r not in sb][:limit]
    only_b = [r for r in map(repr, duck_rows) if r not in sa][:limit]
    return f"spark={len(a)} duck={len(b)}\nonly spark: {only_a}\nonly duck: {only_b}"
