"""Reminders for users who looked at their cart and placed no order in time.

A cart view sets a reminder unless one is pending, an order cancels it, and one still pending at its time
is sent.  A user's state is the pending reminder; events wait until the watermark has passed them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillflow.session import ship_package
from rillflow.streaming.keyed import KeyedStep, ordered_scan

REMINDER_SCHEMA = "user string, cart_ts long, remind_ts long"
VIEW, ORDER = 0, 1                  # kinds of events; at equal times views come first
NEVER = 1 << 62


def reminders_due(events: Iterable[tuple[int, int]], pending: int | None, until: int, wait_ms: int) -> tuple[list[int], int | None]:
    """Cart times of the reminders sent up to ``until``, and that of the one then pending.

    ``events`` are (time, kind) in order, none after ``until``.  Events at the very time of a reminder come after it.
    """
    sent = []
    for ts, kind in events:
        if pending is not None and pending + wait_ms <= ts:
            sent.append(pending)
            pending = None
        if kind == ORDER:
            pending = None
        elif pending is None:
            pending = ts
    if pending is not None and pending + wait_ms <= until:
        sent.append(pending)
        pending = None
    return sent, pending


class ReminderStep(KeyedStep):
    """Per user: the time of the cart view with a reminder pending.  It is sent in event time, also when no further event comes."""

    def __init__(self, wait_ms: int):
        self.wait_ms = wait_ms

    def start(self):
        return None

    def step(self, state, row):
        sent, pending = reminders_due([(row["ts_ms"], row["kind"])], state, -NEVER, self.wait_ms)
        return pending, [(row["user"], ts, ts + self.wait_ms) for ts in sent]

    def due(self, state):
        return None if state is None else state + self.wait_ms

    def fire(self, key, state):
        return None, [(key, state, state + self.wait_ms)]


def reminder_stream(events: DataFrame, max_delay: str, wait_ms: int = 900_000) -> DataFrame:
    """Stream of (user, cart_ts, remind_ts) from a stream of (user, ts_ms, kind), kind being ``VIEW`` or ``ORDER``.

    A reminder is sent once the watermark, ``max_delay`` behind the newest event, has reached its time.
    """
    columns = ["user", "ts_ms", "kind"]
    return ordered_scan(events.withColumn("kind", F.col("kind").cast("int")), ReminderStep(wait_ms), "user", "ts_ms", "kind", columns,
                        StructType.fromDDL(REMINDER_SCHEMA), max_delay)


def all_reminders(events: DataFrame, wait_ms: int = 900_000) -> DataFrame:
    """The same from a table of all events.  Users are walked through in order, a batch of rows in memory at a time."""
    ship_package(events.sparkSession)

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, pending = None, None
        for pdf in frames:
            out = []
            for user, rows in pdf.groupby("user", sort=False):
                if user != last and pending is not None:
                    out.append((last, pending))
                    pending = None
                events = list(zip(rows["ts_ms"].tolist(), rows["kind"].tolist()))
                sent, pending = reminders_due(events, pending if user == last else None, events[-1][0], wait_ms)
                out += [(user, ts) for ts in sent]
                last = user
            yield pd.DataFrame([(user, ts, ts + wait_ms) for user, ts in out], columns=["user", "cart_ts", "remind_ts"])
        if pending is not None:
            yield pd.DataFrame({"user": [last], "cart_ts": [pending], "remind_ts": [pending + wait_ms]})

    ordered = events.select("user", "ts_ms", "kind").repartition("user").sortWithinPartitions("user", "ts_ms", "kind")
    return ordered.mapInPandas(walk, REMINDER_SCHEMA)
