"""Alerts for feeds that have gone silent, raised by the clock.

A live stream can't wait for a feed's next row to find that none came, so each feed has a timer in
processing time that its rows put off.  The table of alerts is a log: an alert is written when the clock
reaches it, and once more with the next arrival when the feed resumes.  An alert whose next arrival turns out
to have been in time (its row only reached the stream late) is void; :func:`read_alerts` settles this.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from rillflow.session import ship_package
from rillflow.streaming.sinks import path_exists, state_partitions, use_rocksdb_state

ALERT_SCHEMA = "feed string, last_arrival long, alert_at long, resumed_at long"


def _alerts(feed: str, last: list[int], resumed: list[int | None], silence_ms: int) -> pd.DataFrame:
    return pd.DataFrame({"feed": feed, "last_arrival": last, "alert_at": [a + silence_ms for a in last],
                         "resumed_at": pd.array(resumed, dtype="Int64")})


class SilenceProcessor(StatefulProcessor):
    """Keyed by feed: its last arrival and whether the alert for it has been raised."""

    def __init__(self, silence_ms: int):
        self.silence_ms = silence_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "arrival long, raised boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        seen, raised = self.last.get() if self.last.exists() else (None, False)
        arrivals = np.unique(np.concatenate([pdf[["first", "last"]].to_numpy("int64").ravel() for pdf in rows]))
        if seen is not None:
            arrivals = np.concatenate([[seen], arrivals[arrivals > seen]])
        if seen is not None and len(arrivals) == 1:
            return
        silent = np.diff(arrivals) > self.silence_ms
        if raised:
            silent[0] = True  # tells when the feed resumed, or that it never stopped
        if silent.any():
            yield _alerts(key[0], arrivals[:-1][silent].tolist(), arrivals[1:][silent].tolist(), self.silence_ms)
        if seen is not None and not raised:
            self.handle.deleteTimer(int(seen) + self.silence_ms)
        newest = int(arrivals[-1])
        self.last.update((newest, False))
        self.handle.registerTimer(newest + self.silence_ms)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, raised = self.last.get()
        if not raised and expiredTimerInfo.getExpiryTimeInMs() == last + self.silence_ms:
            self.last.update((last, True))
            yield _alerts(key[0], [int(last)], [None], self.silence_ms)

    def close(self) -> None:
        pass


def silence_stream(arrivals: DataFrame, silence_ms: int = 5_000) -> DataFrame:
    """Log of alerts from a stream of (feed, arrival), arrival being epoch milliseconds.

    Each task first reduces its rows to the first and last arrival per feed and time slot.  No silence fits
    between two arrivals of a slot, so a feed's state sees a few rows a slot however many the feed delivers.
    """
    ship_package(arrivals.sparkSession)

    def slot_ends(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            slots = pdf.groupby(["feed", pdf["arrival"] // silence_ms])["arrival"].agg(first="min", last="max")
            yield slots.reset_index("feed")

    ends = arrivals.select("feed", "arrival").mapInPandas(slot_ends, "feed string, first long, last long")
    return ends.groupBy("feed").transformWithStateInPandas(SilenceProcessor(silence_ms), ALERT_SCHEMA, "Append", "ProcessingTime")


def watch(alerts: DataFrame, table: str, checkpoint: str, every: str = "1 second") -> StreamingQuery:
    """Start the watch.  It runs until stopped, looks at the clock ``every`` so often and appends to ``table``."""
    use_rocksdb_state(alerts.sparkSession)
    with state_partitions(alerts.sparkSession):
        return (alerts.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
                      .outputMode("append").trigger(processingTime=every).start())


def stop_when_idle(query: StreamingQuery, idle_batches: int = 2) -> None:
    """Stop a watch over recorded feeds once that many batches in a row brought no rows; re-raise its failure, if any."""
    idle = -1
    while query.isActive and idle < idle_batches:
        time.sleep(0.1)
        recent = query.recentProgress
        newest = next((i for i, p in enumerate(reversed(recent)) if p["numInputRows"] > 0), len(recent))
        idle = newest if recent else -1
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """One row per alert, ``resumed_at`` being the feed's next arrival, null as long as there is none."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], ALERT_SCHEMA)
    log = spark.read.schema(ALERT_SCHEMA).parquet(table)
    settled = log.groupBy("feed", "last_arrival", "alert_at").agg(F.max("resumed_at").alias("resumed_at"))
    return settled.where(F.col("resumed_at").isNull() | (F.col("resumed_at") > F.col("alert_at")))
