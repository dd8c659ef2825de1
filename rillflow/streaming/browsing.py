"""Orders with the pages their buyers viewed around them, from a live order and a live click stream."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.functions.columns import floor_div_by
from rillflow.session import ship_package

SLOT_MS = 60_000             # width of the time slots on which orders and clicks meet
BROWSING_SCHEMA = ("event_id long, order_id string, user_id string, order_ts long, pages_before array<string>, "
                   "pages_after array<string>")


def bundled_clicks(clicks: DataFrame, slot_ms: int = SLOT_MS) -> DataFrame:
    """Clicks of a user and time slot that lie near each other in the input, as one row with their earliest time.

    A stream keeps every row of a join in its state, so fewer rows cost less.  Works on tables and streams.
    """
    ship_package(clicks.sparkSession)

    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [("ts", "min"), ("ts", "list"), ("seq", "list"), ("url", "list")]
            rows = pa.Table.from_batches([batch]).group_by(["user", "click_slot"], use_threads=False).aggregate(lists)
            yield from rows.select(["user", "click_slot", "ts_min", "ts_list", "seq_list", "url_list"]).rename_columns(
                ["user", "click_slot", "first_ts", "ts", "seq", "url"]).to_batches()

    timed = clicks.where(F.col("user").isNotNull()).select("user", floor_div_by("ts_ms", slot_ms).alias("click_slot"),
                                                           F.col("ts_ms").alias("ts"), "seq", "url")
    return timed.mapInArrow(bundle, "user string, click_slot long, first_ts long, ts array<long>, seq array<long>, url array<string>")


def orders_with_pages(orders: DataFrame, clicks: DataFrame, before_ms: int = 5_000, after_ms: int = 10_000,
                      max_delay: str | None = None) -> DataFrame:
    """One row per order with the urls its buyer viewed from ``before_ms`` before to ``after_ms`` after it.

    ``orders`` needs event_id, order_id, user_id and ts_ms; ``clicks`` needs user, seq, url and ts_ms.  Copies
    of an order or click count once.  Both may be tables or, with a ``max_delay`` for the watermarks,
    streams: then an order is emitted once no click can reach it any more.

    Orders and clicks meet on the user and a time slot, so the clicks of a busy user are spread over many
    tasks.  An order near the border of two slots meets both and is put together afterwards.
    """
    o = orders.withColumn("order_time", F.timestamp_millis("ts_ms"))
    c = bundled_clicks(clicks).withColumn("click_time", F.timestamp_millis("first_ts"))
    if max_delay:  # a bundle with a late click is late as a whole
        o, c = o.withWatermark("order_time", max_delay), c.withWatermark("click_time", max_delay)
    slots = F.sequence(floor_div_by(F.col("ts_ms") - before_ms, SLOT_MS), floor_div_by(F.col("ts_ms") + after_ms, SLOT_MS))
    o = o.select("event_id", "order_id", "user_id", F.col("ts_ms").alias("order_ts"), "order_time",
                 F.explode(slots).alias("order_slot"))
    near = ((F.col("user_id") == F.col("user")) & (F.col("order_slot") == F.col("click_slot"))
            & (F.col("click_time") >= F.col("order_time") - F.expr(f"INTERVAL {before_ms + SLOT_MS} MILLISECONDS"))
            & (F.col("click_time") <= F.col("order_time") + F.expr(f"INTERVAL {after_ms} MILLISECONDS")))
    around = F.filter(F.arrays_zip("ts", "seq", "url"), lambda click: click["ts"].between(
        F.col("order_ts") - before_ms, F.col("order_ts") + after_ms))
    order = ["event_id", "order_id", "user_id", "order_ts", "order_time"]
    clicked = o.join(c, near, "left_outer").select(*order, F.explode_outer(around).alias("click")).groupBy(*order).agg(
        F.sort_array(F.collect_set("click")).alias("clicks"))

    def pages(keep):
        return F.transform(F.filter("clicks", keep), lambda click: click["url"])

    return clicked.select("event_id", "order_id", "user_id", "order_ts",
                          pages(lambda click: click["ts"] <= F.col("order_ts")).alias("pages_before"),
                          pages(lambda click: click["ts"] > F.col("order_ts")).alias("pages_after"))
