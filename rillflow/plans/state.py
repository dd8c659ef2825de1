"""Per-user running state over clicks: running reduce and count, inactivity resets, timers and
periodic reports.  A user's clicks are taken in (ts_ms, seq) order; exact repeats are separate rows."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions.columns import epoch_millis
from rillflow.operators import keyed
from rillflow.session import ship_package
from rillflow.sources.tables import read_table


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_hits").where(F.col("user").isNotNull())


def running_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At each click, the user's first URL and the latest event time so far.

    In (ts_ms, seq) order the latest time so far is the row's own, so only the first URL needs
    state: a per-user ``min_by`` aggregate joined back to the clicks.
    """
    hits = _users(spark, tables_dir).select("user", "seq", "ts_ms", "url")
    with_first = keyed.with_first_value(hits, "user", "url", "ts_ms", "seq", out="first_url")
    return with_first.select("user", "seq", "ts_ms", "first_url", F.col("ts_ms").alias("latest_ts"))


RUNNING_REDUCE_SQL = """
SELECT "user", seq, ts_ms, first(url ORDER BY ts_ms, seq) OVER (PARTITION BY "user") AS first_url, ts_ms AS latest_ts
FROM page_hits WHERE "user" IS NOT NULL
"""


def running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At each click, how many clicks the user has made so far."""
    hits = _users(spark, tables_dir).select("user", "seq", "ts_ms")
    return keyed.with_running_totals(hits, "user", "ts_ms", "seq").select("user", "seq", "ts_ms", "cnt")


RUNNING_COUNT_SQL = """
SELECT "user", seq, ts_ms, row_number() OVER (PARTITION BY "user" ORDER BY ts_ms, seq) AS cnt
FROM page_hits WHERE "user" IS NOT NULL
"""


def ttl_count(spark: SparkSession, tables_dir: str, ttl_ms: int = 10_000) -> DataFrame:
    """Running click count per user that restarts after ``ttl_ms`` without a click."""
    hits = _users(spark, tables_dir).select("user", "seq", "ts_ms")
    return keyed.with_run_position(hits, "user", "ts_ms", "seq", ttl_ms).select("user", "seq", "ts_ms", "cnt")


TTL_COUNT_SQL = """
WITH o AS (SELECT "user", seq, ts_ms, lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) AS prev,
                  row_number() OVER (PARTITION BY "user" ORDER BY ts_ms, seq) AS rn
           FROM page_hits WHERE "user" IS NOT NULL),
r AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev >= 10000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY "user" ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run FROM o)
SELECT "user", seq, ts_ms, row_number() OVER (PARTITION BY "user", run ORDER BY rn) AS cnt FROM r
"""


def event_time_timers(spark: SparkSession, tables_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Each click plus a follow-up 5 s later in event time; same-time follow-ups of a user collapse."""
    return keyed.timer_rows(_users(spark, tables_dir), "user", "ts_ms", delay_ms)


EVENT_TIME_TIMERS_SQL = """
SELECT "user", 'event' AS kind, ts_ms AS at FROM page_hits WHERE "user" IS NOT NULL
UNION ALL
SELECT DISTINCT "user", 'timer', ts_ms + 5000 FROM page_hits WHERE "user" IS NOT NULL
"""


def processing_time_timers(spark: SparkSession, tables_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Each click plus a follow-up 5 s later by arrival time; same-time follow-ups of a user collapse."""
    hits = _users(spark, tables_dir).select("user", epoch_millis("ingest_ts").alias("arrival_ms"))
    return keyed.timer_rows(hits, "user", "arrival_ms", delay_ms)


PROCESSING_TIME_TIMERS_SQL = """
SELECT "user", 'event' AS kind, epoch_ms(ingest_ts) AS at FROM page_hits WHERE "user" IS NOT NULL
UNION ALL
SELECT DISTINCT "user", 'timer', epoch_ms(ingest_ts) + 5000 FROM page_hits WHERE "user" IS NOT NULL
"""


def every_nth_average(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """At every fifth click of a user, the floored mean of all that user's click times so far."""
    return keyed.every_nth_mean(_users(spark, tables_dir).select("user", "ts_ms", "seq"), "user", "ts_ms", "seq", n)


EVERY_NTH_AVERAGE_SQL = """
WITH o AS (SELECT "user", row_number() OVER w AS k, sum(CAST(ts_ms AS HUGEINT)) OVER w AS s
           FROM page_hits WHERE "user" IS NOT NULL
           WINDOW w AS (PARTITION BY "user" ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING))
SELECT "user", k, CAST(floor(s / k) AS BIGINT) AS avg_ts FROM o WHERE k % 5 = 0
"""


def periodic_reports(clicks: DataFrame, key: str, ts_col: str, tie_col: str, interval_ms: int) -> DataFrame:
    """Per key, a click with no pending timer sets one ``interval_ms`` later; each firing reports the
    key's cumulative click count at the firing time.

    A firing at ``f`` counts the key's clicks with time <= ``f``; the key's first click after ``f``
    sets the next timer.  Rows are hash-partitioned by key and sorted by (key, time, tie); a pandas
    scan walks each partition in Arrow batches with the pending timer and running count of the
    current key carried across batches, so memory stays bounded however many clicks a key has.
    """
    ship_package(clicks.sparkSession)
    key_type = clicks.schema[key].dataType
    rows = (clicks.select(F.col(key).alias("_k"), F.col(ts_col).alias("_ts"), F.col(tie_col).alias("_tie"))
                  .repartition(F.col("_k")).sortWithinPartitions("_k", "_ts", "_tie"))
    schema = T.StructType([T.StructField("_k", key_type), T.StructField("fire_ts", T.LongType()),
                           T.StructField("cnt", T.LongType())])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, fire, count = None, None, 0
        started = False
        for pdf in batches:
            keys, fires, counts = [], [], []
            for k, t in zip(pdf["_k"].tolist(), pdf["_ts"].tolist()):
                if not started or k != current:
                    if started and fire is not None:
                        keys.append(current), fires.append(fire), counts.append(count)
                    current, fire, count, started = k, None, 0, True
                if fire is not None and t > fire:
                    keys.append(k), fires.append(fire), counts.append(count)
                    fire = None
                count += 1
                if fire is None:
                    fire = t + interval_ms
            yield pd.DataFrame({"_k": keys, "fire_ts": fires, "cnt": counts})
        if started and fire is not None:
            yield pd.DataFrame({"_k": [current], "fire_ts": [fire], "cnt": [count]})

    return rows.mapInPandas(scan, schema).select(F.col("_k").alias(key), "fire_ts", "cnt")


def periodic_page_views(spark: SparkSession, tables_dir: str, interval_ms: int = 10_000) -> DataFrame:
    """Per user, a timer 10 s after a click with none pending; each firing reports the cumulative count."""
    return periodic_reports(_users(spark, tables_dir), "user", "ts_ms", "seq", interval_ms)


PERIODIC_PAGE_VIEWS_SQL = """
WITH RECURSIVE u AS (SELECT "user", ts_ms FROM page_hits WHERE "user" IS NOT NULL),
fires(usr, fire_ts) AS (
  SELECT "user", min(ts_ms) + 10000 FROM u GROUP BY "user"
  UNION ALL
  SELECT f.usr, (SELECT min(ts_ms) FROM u WHERE u."user" = f.usr AND u.ts_ms > f.fire_ts) + 10000
  FROM fires f
  WHERE EXISTS (SELECT 1 FROM u WHERE u."user" = f.usr AND u.ts_ms > f.fire_ts))
SELECT usr AS "user", fire_ts, (SELECT count(*) FROM u WHERE u."user" = f.usr AND u.ts_ms <= f.fire_ts) AS cnt
FROM fires f
"""
