"""Unpaid-order detection on a stream of order events, with per-order state and event-time timers.

Per order, 'create' and 'pay' events are buffered until the watermark passes them and then taken
in (event time, event id) order: a pay closes every open create, as paid when it came less than the
deadline after the create and as a timeout otherwise; a create still open when the watermark
passes its deadline times out.  Paid orders and timeouts go to two tables.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from rillflow.session import ship_package
from rillflow.streaming.markers import MARKER_KEY
from rillflow.streaming.sinks import run_until_done, state_partitions, use_rocksdb_state, write_batch

OUTPUT_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("create_ts", T.LongType()), T.StructField("pay_ts", T.LongType()),
    T.StructField("status", T.StringType())])

_CREATE, _PAY = "create", "pay"


class OrderPaymentProcessor(StatefulProcessor):
    """Keyed by a hash bucket of order ids, so that one call serves many orders.

    The bucket's value state holds the buffered events and the open creates of its orders.  Events
    at or below the watermark are released in (order, event time, event id) order; one timer per
    bucket, at the earliest buffered event or open deadline, brings the bucket back when the
    watermark passes it.
    """

    def __init__(self, deadline_ms: int):
        self.deadline_ms = deadline_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("orders", "pending string, timer long")

    def _load(self) -> tuple[dict, int | None]:
        if not self.state.exists():
            return {"buffer": [], "open": {}}, None
        pending, timer = self.state.get()
        return json.loads(pending), (None if timer is None or pd.isna(timer) else int(timer))

    def _process(self, pending: dict, watermark: int) -> list[tuple]:
        buffer, open_creates = pending["buffer"], pending["open"]
        ready = sorted((row for row in buffer if row[0] <= watermark), key=lambda r: (r[4], r[0], r[1]))
        pending["buffer"] = [row for row in buffer if row[0] > watermark]
        out = []
        for ts, _event_id, kind, user, order_id in ready:
            if kind == _CREATE:
                open_creates.setdefault(order_id, []).append([ts, user])
            else:
                for created, creator in open_creates.pop(order_id, []):
                    paid = ts - created < self.deadline_ms
                    out.append((order_id, creator, created, ts if paid else None, "paid" if paid else "timeout"))
        for order_id in list(open_creates):
            keep = []
            for created, creator in open_creates[order_id]:
                if created + self.deadline_ms <= watermark:
                    out.append((order_id, creator, created, None, "timeout"))
                else:
                    keep.append([created, creator])
            if keep:
                open_creates[order_id] = keep
            else:
                del open_creates[order_id]
        return out

    def _finish(self, pending: dict, timer: int | None, out: list[tuple]) -> Iterator[pd.DataFrame]:
        due = [row[0] for row in pending["buffer"]]
        due += [created + self.deadline_ms for creates in pending["open"].values() for created, _ in creates]
        next_timer = min(due) if due else None
        if next_timer is not None and next_timer != timer:
            if timer is not None:
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(next_timer)
        elif next_timer is None and timer is not None:
            self.handle.deleteTimer(timer)
        if due:
            self.state.update((json.dumps(pending), next_timer))
        else:
            self.state.clear()
        if out:
            yield pd.DataFrame(out, columns=OUTPUT_SCHEMA.fieldNames())

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pending, timer = self._load()
        for pdf in rows:
            pdf = pdf[pdf["event_type"].isin([_CREATE, _PAY])]
            pending["buffer"].extend([int(t), int(e), k, u, o] for t, e, k, u, o in zip(
                pdf["ts_ms"], pdf["event_id"], pdf["event_type"], pdf["user_id"], pdf["order_id"]))
        watermark = timerValues.getCurrentWatermarkInMs()
        out = self._process(pending, watermark) if watermark > 0 else []
        yield from self._finish(pending, timer, out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        pending, _ = self._load()
        out = self._process(pending, timerValues.getCurrentWatermarkInMs())
        yield from self._finish(pending, None, out)

    def close(self) -> None:
        pass


def order_outcomes(events: DataFrame, max_delay: str, deadline_ms: int = 900_000, buckets: int = 256) -> DataFrame:
    """Stream of (order_id, user_id, create_ts, pay_ts, status) from a stream of order events.

    ``events`` needs event_id, user_id, order_id, event_type and ts_ms; events later than
    ``max_delay`` behind the newest event seen are dropped by the watermark.  Orders are spread
    over ``buckets`` state keys.
    """
    ship_package(events.sparkSession)
    relevant = events.where(F.col("event_type").isin(_CREATE, _PAY) | (F.col("order_id") == F.lit(MARKER_KEY)))
    timed = (relevant.select(F.pmod(F.xxhash64("order_id"), F.lit(buckets)).alias("bucket"),
                             "order_id", "user_id", "event_type", "event_id", "ts_ms",
                             F.timestamp_millis("ts_ms").alias("event_time"))
                     .withWatermark("event_time", max_delay))
    return (timed.groupBy("bucket")
                 .transformWithStateInPandas(OrderPaymentProcessor(deadline_ms), OUTPUT_SCHEMA, "Append", "EventTime"))


def write_order_outcomes(outcomes: DataFrame, paid_table: str, timeout_table: str, checkpoint: str) -> int:
    """Write paid orders and timeouts to two tables, each micro-batch under its batch id.

    Returns the number of rows dropped as late.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.where(F.col("status") == "paid"), paid_table, batch_id)
            write_batch(batch.where(F.col("status") == "timeout"), timeout_table, batch_id)
        finally:
            batch.unpersist()

    use_rocksdb_state(outcomes.sparkSession)
    with state_partitions(outcomes.sparkSession):
        query = (outcomes.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
                         .trigger(availableNow=True).start())
    return run_until_done(query)
