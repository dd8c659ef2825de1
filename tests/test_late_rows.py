"""Streams that get a table in several files, with rows far behind the watermark, equal their batch form."""

from __future__ import annotations

import os
import time

import pytest

from rillflow.plans import live, streams
from rillflow.sources.tables import SCHEMAS
from tests.helpers import assert_same_bag, duckdb_rows, spark_rows
from tests.tables import clicks, write_tables

HOUR = 3_600_000
START = 1_770_000_000_000


def order(event_id, user, order_id, kind, ts_ms):
    return {"event_id": event_id, "user_id": user, "order_id": order_id, "event_type": kind, "ts_ms": ts_ms}


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    """Tables in two files each; the second brings rows two days late.  Streams read a file at a time."""
    hits = clicks(*[(u, p, START + t) for t, u, p in [
        (0, "ann", "./home"), (4_000, "ann", "./cart"), (9_000, "ann", "./login"), (60 * HOUR, "bob", "./home")]])
    later = clicks(*[(u, p, START + t) for t, u, p in [
        (5_000, "ann", "./buy"), (61 * HOUR, "bob", "./pay"), (11_000, "eve", "./pay")]], start_seq=10)
    orders = [order(1, "ann", "o1", "create", START + 5_000), order(2, "bob", "o2", "create", START + 60 * HOUR)]
    late_orders = [order(3, "ann", "o1", "pay", START + 7_000), order(4, "eve", "o3", "create", START + 9_000),
                   order(5, "bob", "o2", "pay", START + 60 * HOUR + 900_000)]
    path = write_tables(spark, str(tmp_path), page_hits=hits, order_events=orders)
    time.sleep(1.1)
    for name, rows in (("page_hits", later), ("order_events", late_orders)):
        fields = SCHEMAS[name].fieldNames()
        spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name]).coalesce(1).write.mode(
            "append").parquet(os.path.join(path, f"{name}.parquet"))
    read = streams.read_table_stream
    for module in (live, streams):
        monkeypatch.setattr(module, "read_table_stream", lambda *args: read(*args, max_files_per_trigger=1))
    return path


@pytest.mark.parametrize("module,name", [
    (streams, "cart_reminders_stream"), (streams, "order_browsing_stream"), (streams, "unpaid_order_alerts_stream"),
    (streams, "running_count_stream"), (live, "customer_activity_stream")])
def test_no_late_row_is_lost(spark, folder, module, name):
    sql = getattr(module, f"{name.upper()}_SQL")
    for table in ("page_hits", "order_events", "login_attempts"):
        sql = sql.replace(f" {table}", f" read_parquet('{folder}/{table}.parquet/*.parquet')")
    assert_same_bag(spark_rows(getattr(module, name)(spark, folder)), duckdb_rows("", sql), name)
