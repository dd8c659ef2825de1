"""Shared test helpers: running SQL on DuckDB over the table folder and comparing result bags."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["page_hits", "log_lines", "login_attempts", "gateway_logins", "order_events", "app_payments",
          "provider_payments", "action_rules", "fsm_transitions"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, taken from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, pd.Timestamp):
        return _norm(v.to_pydatetime())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(_norm(x) for x in r) for r in rows]


def _key(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def assert_same_bag(spark_result, duck_result, label: str = "") -> None:
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, f"{label}: columns {s_cols} != {d_cols}"
    d_rows = [tuple(_norm(x) for x in r) for r in d_rows]
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    if s_sorted != d_sorted:
        s_set, d_set = pd.Series(s_sorted).value_counts(), pd.Series(d_sorted).value_counts()
        only_s = (s_set.sub(d_set, fill_value=0)).loc[lambda x: x > 0]
        only_d = (d_set.sub(s_set, fill_value=0)).loc[lambda x: x > 0]
        raise AssertionError(
            f"{label}: {len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
            f"only spark {len(only_s)} e.g. {list(only_s.index[:3])}; "
            f"only duckdb {len(only_d)} e.g. {list(only_d.index[:3])}")
