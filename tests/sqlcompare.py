"""Compare a Spark result with DuckDB running the query's reference SQL on the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["sale_orders", "order_lines", "products", "moves", "move_lines", "payments", "order_items",
          "settlements", "fiscal_docs", "fiscal_files", "attachments", "worklists", "edi_docs", "order_xref", "pickings", "picking_worklist"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A value in a form both engines agree on: decimals and floats to 6 places, structs as tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict().values())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    order = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in order) for r in rel.fetchall()), key=repr)


def diff(spark_rows, sql_rows, limit=5) -> str:
    a, b = set(spark_rows), set(sql_rows)
    return (f"spark {len(spark_rows)} rows, sql {len(sql_rows)} rows; only spark: {sorted(a - b, key=repr)[:limit]}; "
            f"only sql: {sorted(b - a, key=repr)[:limit]}")
