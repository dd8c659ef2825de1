"""Live reports over the shop's feeds: repaired page views, boards of top pages, silent feeds, user activity.

Each job replays its tables as streams, keeps its tables and checkpoint in a fresh folder under the session's
checkpoint root and returns the table it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.columns import epoch_millis
from rillflow.session import run_folder
from rillflow.sources.tables import SCHEMAS, read_table, read_table_stream, table_bytes
from rillflow.streaming import activity, boards, late, markers, repair, silence
from rillflow.streaming.sinks import append_stream, partitions_for

# The shop's feeds deliver rows up to six hours late; streams wait so long.  Users with later rows are done anew.
LATEST_ARRIVAL = "7 hours"


def late_click_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per url in 10 s windows every 2 s, counted live under a 5 s watermark with a minute for corrections.

    Clicks that come later still go to a late table, which is merged back: ``cnt`` has every view.
    """
    run = run_folder(spark, "late_click_repair")
    counts = repair.WindowCounts(os.path.join(run, "views"))
    counts.run(read_table_stream(spark, tables_dir, "page_hits"), os.path.join(run, "checkpoint"))
    return counts.repaired_counts(spark)


LATE_CLICK_REPAIR_SQL = """
WITH h AS (SELECT url, ts_ms, max(ts_ms) OVER (ORDER BY ingest_ts GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS m
           FROM page_hits),
w AS (SELECT url, m, unnest([ts_ms - ts_ms % 2000 - 2000 * k FOR k IN range(5)]) AS window_start FROM h WHERE url IS NOT NULL),
c AS (SELECT *, m IS NULL OR window_start + 70000 > m AS live FROM w)
SELECT url, window_start, window_start + 10000 AS window_end, count(*) FILTER (live) AS live_cnt,
       count(*) FILTER (NOT live) AS missed_cnt, count(*) AS cnt FROM c GROUP BY url, window_start
"""


def live_page_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two most viewed pages per 10 s window every 5 s, each with its place on the board before.

    A board is published when its window is over and corrected when late clicks change it.
    """
    run = run_folder(spark, "live_page_board")
    pages = boards.PageBoards(os.path.join(run, "pages"))
    pages.run(read_table_stream(spark, tables_dir, "page_hits"), os.path.join(run, "checkpoint"))
    return pages.final(spark)


LIVE_PAGE_BOARD_SQL = """
WITH p AS (SELECT string_split(url, '?')[1] AS path, unnest([ts_ms // 5000 * 5000, ts_ms // 5000 * 5000 - 5000]) AS window_start
           FROM page_hits WHERE url IS NOT NULL),
b AS (SELECT window_start, path, count(*) AS cnt, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, path) AS INTEGER)
      AS rank FROM p GROUP BY 1, 2 QUALIFY rank <= 2)
SELECT b.window_start, b.window_start + 10000 AS window_end, b.rank, b.path, b.cnt, e.rank AS prev_rank
FROM b LEFT JOIN b e ON e.window_start = b.window_start - 5000 AND e.path = b.path
"""


def feed_silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alert for every time that the click or the sign-in feed delivered nothing for 5 s."""
    run = run_folder(spark, "feed_silence_alerts")
    arrivals = [read_table_stream(spark, tables_dir, feed).select(F.lit(feed).alias("feed"), epoch_millis(arrived).alias("arrival"))
                for feed, arrived in (("page_hits", "ingest_ts"), ("login_attempts", "received_ts"))]
    table = os.path.join(run, "alerts")
    silence.stop_when_idle(silence.watch(silence.silence_stream(arrivals[0].unionByName(arrivals[1])), table,
                                         os.path.join(run, "checkpoint"), every="0 seconds"))
    return silence.read_alerts(spark, table)


FEED_SILENCE_ALERTS_SQL = """
WITH a AS (SELECT 'page_hits' AS feed, epoch_ms(ingest_ts) AS a FROM page_hits
           UNION SELECT 'login_attempts', epoch_ms(received_ts) FROM login_attempts),
n AS (SELECT *, lead(a) OVER (PARTITION BY feed ORDER BY a) AS following FROM a)
SELECT feed, a AS last_arrival, a + 5000 AS alert_at, following AS resumed_at FROM n
WHERE following IS NULL OR following > a + 5000
"""


def _activity_events(clicks: DataFrame, attempts: DataFrame, orders: DataFrame) -> DataFrame:
    """All three feeds as (user, ts_ms, feed, id, kind); end-of-input markers among the clicks stay."""
    def events(table: DataFrame, feed: int, user: str, message: str, kind) -> DataFrame:
        return table.where(F.col(user).isNotNull()).select(
            F.col(user).alias("user"), "ts_ms", F.lit(feed).alias("feed"), F.coalesce(message, F.lit(-1)).alias("id"),
            kind.cast("int").alias("kind"))

    failed = F.when(F.col("status") == "fail", activity.FAILED_LOGIN).otherwise(activity.OTHER)
    placed = F.when(F.col("event_type") == "create", activity.ORDER).otherwise(activity.OTHER)
    return (events(clicks, 0, "user", "seq", F.lit(activity.CLICK)).unionByName(events(attempts, 1, "user_id", "attempt_id", failed))
            .unionByName(events(orders, 2, "user_id", "event_id", placed)))


def customer_activity_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active user's clicks, failed logins and orders so far, at most every 10 s."""
    run = run_folder(spark, "customer_activity_stream")
    control, schema = os.path.join(run, "control"), SCHEMAS["page_hits"]
    feeds = {"page_hits": "user", "login_attempts": "user_id", "order_events": "user_id"}
    clicks, attempts, orders = (read_table_stream(spark, tables_dir, name) for name in feeds)
    reports = activity.activity_stream(
        _activity_events(clicks.unionByName(markers.control_stream(spark, control, schema)), attempts, orders), LATEST_ARRIVAL)
    out = os.path.join(run, "reports")
    partitions = partitions_for(spark, sum(table_bytes(spark, tables_dir, name) for name in feeds))
    dropped = markers.run_to_end_of_input(lambda: append_stream(reports, out, os.path.join(run, "checkpoint"), partitions),
                                          spark, control, schema, "user", "ts_ms")
    found = spark.read.schema(activity.ACTIVITY_SCHEMA).parquet(out).where(F.col("user") != markers.MARKER_KEY)
    if not dropped:
        return found
    tables = {name: read_table(spark, tables_dir, name) for name in feeds}
    first, *others = (late.late_keys(tables[name], key, "ts_ms", LATEST_ARRIVAL).toDF("user") for name, key in feeds.items())
    users = first.union(others[0]).union(others[1]).distinct()
    return late.replace_late_keys(found, users, "user", lambda: activity.all_activity(
        _activity_events(*tables.values()).join(users, "user", "left_semi")))


CUSTOMER_ACTIVITY_STREAM_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT "user", ts_ms AS ts, 0 AS kind, seq AS id FROM page_hits WHERE "user" IS NOT NULL
  UNION ALL SELECT DISTINCT user_id, ts_ms, CASE WHEN status = 'fail' THEN 1 ELSE 3 END, attempt_id FROM login_attempts
  UNION ALL SELECT DISTINCT user_id, ts_ms, CASE WHEN event_type = 'create' THEN 2 ELSE 4 END, event_id FROM order_events),
t AS (SELECT "user", ts, sum(count(*) FILTER (kind = 0)) OVER w AS clicks, sum(count(*) FILTER (kind = 1)) OVER w AS fails,
             sum(count(*) FILTER (kind = 2)) OVER w AS orders
      FROM e GROUP BY "user", ts WINDOW w AS (PARTITION BY "user" ORDER BY ts)),
n AS (SELECT "user", ts, max(clicks) OVER f AS clicks, max(fails) OVER f AS fails, max(orders) OVER f AS orders,
             min(ts) OVER (PARTITION BY "user" ORDER BY ts RANGE BETWEEN 10001 FOLLOWING AND UNBOUNDED FOLLOWING) AS following
      FROM t WINDOW f AS (PARTITION BY "user" ORDER BY ts RANGE BETWEEN CURRENT ROW AND 10000 FOLLOWING)),
r AS (SELECT "user", min(ts) AS ts FROM t GROUP BY 1
      UNION ALL SELECT n."user", n.following FROM r JOIN n ON n."user" = r."user" AND n.ts = r.ts WHERE n.following IS NOT NULL)
SELECT "user", ts + 10000 AS fire_ts, CAST(clicks AS BIGINT) AS clicks, CAST(fails AS BIGINT) AS failed_logins,
       CAST(orders AS BIGINT) AS orders FROM r JOIN n USING ("user", ts)
"""
