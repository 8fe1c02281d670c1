"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ["subscriber_months", "order_sheet", "user_sheet", "user_order_sheet", "impressions", "customer_orders",
              "news_posts"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _cell(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None).isoformat() if getattr(v, "tzinfo", None) else pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x, digits) for x in v)
    if hasattr(v, "item"):
        return _cell(v.item(), digits)
    return v


def normalise(rows: list[tuple], digits: int = 9) -> list[tuple]:
    out = [tuple(_cell(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(r) for r in res.fetchall()]


def assert_same(spark_df, con, sql: str, digits: int = 9) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalise(s_rows, digits), normalise(d_rows, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"row differs:\n spark  {x}\n duckdb {y}"


def _close(x, y) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, (float, int)) or isinstance(v, float) and isinstance(u, (float, int)):
            if not math.isclose(float(u), float(v), rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif u != v:
            return False
    return True
