"""Row-multiset comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb
import numpy as np

TABLES = ["quote_history", "landing_files", "watchlist_entries", "dashboards", "holdings"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if not os.path.exists(f"{data_dir}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, float_text: bool):
    if v is None:
        return None
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if float_text:
            return float(np.float32(v))
        # Sums in another order differ in the last digits: six decimals, or ten digits of large values.
        return round(v, 6) if abs(v) < 1000 else float(f"{v:.10g}")
    if isinstance(v, str) and float_text and v != "-":
        try:
            return float(np.float32(float(v)))
        except ValueError:
            return v
    return v


def normalise(rows, float_text_cols=()):
    out = Counter()
    for r in rows:
        out[tuple(_norm(v, i in float_text_cols) for i, v in enumerate(r))] += 1
    return out


def assert_same(spark_rows, duck_rows, float_text_cols=()):
    a = normalise([tuple(r) for r in spark_rows], float_text_cols)
    b = normalise(duck_rows, float_text_cols)
    only_spark = a - b
    only_duck = b - a
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in DuckDB, e.g. {list(only_duck)[:3]}"
    )
