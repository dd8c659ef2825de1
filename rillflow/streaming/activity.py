"""Reports on what each active user has done so far, at most one per interval, from several live streams.

A user's earliest event sets a timer; when it fires it reports on all events up to then, and the first event
after it sets the next one.  An idle user costs nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillflow.session import ship_package
from rillflow.streaming.keyed import KeyedStep, ordered_scan

ACTIVITY_SCHEMA = "user string, fire_ts long, clicks long, failed_logins long, orders long"
CLICK, FAILED_LOGIN, ORDER, OTHER = range(4)     # kinds of events; others set timers but aren't reported
NEVER = 1 << 62


def activity_reports(events: Iterable[tuple[int, int]], counts: list[int], fire: int | None, until: int,
                     every_ms: int) -> tuple[list[tuple[int, ...]], int | None]:
    """Reports (time, clicks, failed logins, orders) that fall due up to ``until``, and the timer then set.

    ``events`` are (time, kind) in order of time, none after ``until``.  ``counts``, by kind, is updated.
    """
    reports = []
    for ts, kind in events:
        if fire is not None and ts > fire:
            reports.append((fire, *counts[:OTHER]))
            fire = None
        if fire is None:
            fire = ts + every_ms
        counts[kind] += 1
    if fire is not None and fire <= until:
        reports.append((fire, *counts[:OTHER]))
        fire = None
    return reports, fire


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["user", "fire_ts", "clicks", "failed_logins", "orders"])


class ActivityStep(KeyedStep):
    """Per user: counts so far, the timer set, and the newest message with its time.

    A copy of a message has the message's own time.  It meets the message among the waiting events and is
    dropped there, or comes behind the watermark like any late row; so no ids need to be kept for longer.
    """

    def __init__(self, every_ms: int):
        self.every_ms = every_ms

    def start(self):
        return [[0] * 4, None, None]

    def step(self, state, row):
        counts, fire, last = state
        ts, message = row["ts_ms"], [row["ts_ms"], row["message"]]
        if message == last:
            return state, []
        reports, fire = activity_reports([(ts, row["kind"])], counts, fire, -NEVER, self.every_ms)
        return [counts, fire, message], [(row["user"], *report) for report in reports]

    def due(self, state):
        return state[1]

    def fire(self, key, state):
        counts, fire, last = state
        return [counts, None, last], [(key, fire, *counts[:OTHER])]


def activity_stream(events: DataFrame, max_delay: str, every_ms: int = 10_000) -> DataFrame:
    """Stream of reports from a stream of (user, ts_ms, feed, id, kind); copies are equal in feed and id.

    A report is sent once the watermark, ``max_delay`` behind the newest event, has reached its time.
    """
    messages = events.select("user", "ts_ms", "kind", F.concat_ws(":", "feed", "id").alias("message"))
    return ordered_scan(messages, ActivityStep(every_ms), "user", "ts_ms", "message", messages.columns,
                        StructType.fromDDL(ACTIVITY_SCHEMA), max_delay)


def all_activity(events: DataFrame, every_ms: int = 10_000) -> DataFrame:
    """The same from a table of all events.  Users are walked through in order, a batch of rows in memory at a time."""
    ship_package(events.sparkSession)

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        user, counts, fire = None, [0] * 4, None
        for pdf in frames:
            out = []
            for name, rows in pdf.groupby("user", sort=False):
                if name != user:
                    if fire is not None:
                        out.append((user, fire, *counts[:OTHER]))
                    user, counts, fire = name, [0] * 4, None
                reports, fire = activity_reports(zip(rows["ts_ms"].tolist(), rows["kind"].tolist()), counts, fire, -NEVER, every_ms)
                out += [(user, *report) for report in reports]
            yield _frame(out)
        if fire is not None:
            yield _frame([(user, fire, *counts[:OTHER])])

    once = events.dropDuplicates(["user", "ts_ms", "feed", "id"])
    return once.select("user", "ts_ms", "kind").repartition("user").sortWithinPartitions("user", "ts_ms").mapInPandas(
        walk, ACTIVITY_SCHEMA)
