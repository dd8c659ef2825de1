"""Reports for the shop's analysts: the way to a purchase, pages that led to orders, pages of a session, delays of payment notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.columns import floor_start, url_path
from rillflow.operators import windows as W
from rillflow.operators.credit import credited_outcomes
from rillflow.operators.funnels import funnel_counts
from rillflow.operators.percentiles import exact_percentiles
from rillflow.sources.tables import read_table

_DAY_MS, _HOUR_MS = 86_400_000, 3_600_000


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many users visited the shop, went on to their cart, placed an order and paid."""
    day = floor_start("ts_ms", _DAY_MS).alias("day_start")
    clicks = read_table(spark, tables_dir, "page_hits").where(F.col("user").isNotNull())
    events = read_table(spark, tables_dir, "order_events").withColumnRenamed("user_id", "user")
    return funnel_counts({
        "visitors": clicks.select("user", day, "ts_ms"),
        "cart_users": clicks.where(url_path("url") == "./cart").select("user", day, "ts_ms"),
        "order_users": events.where("event_type = 'create'").select("user", day, "ts_ms"),
        "paid_users": events.where("event_type = 'pay'").select("user", day, "ts_ms")}, "user", "day_start", "ts_ms")


PURCHASE_FUNNEL_SQL = """
WITH h AS (SELECT "user", ts_ms - ts_ms % 86400000 AS day_start, ts_ms,
                  url = './cart' OR starts_with(url, './cart?') AS cart FROM page_hits WHERE "user" IS NOT NULL),
e AS (SELECT user_id AS "user", ts_ms - ts_ms % 86400000 AS day_start, ts_ms, event_type FROM order_events),
u AS (SELECT DISTINCT "user", day_start FROM h),
f AS (SELECT u.*,
  EXISTS (SELECT 1 FROM h WHERE h."user" = u."user" AND h.day_start = u.day_start AND cart) AS c,
  EXISTS (SELECT 1 FROM h JOIN e ON e."user" = h."user" AND e.day_start = h.day_start AND e.ts_ms >= h.ts_ms
          WHERE h."user" = u."user" AND h.day_start = u.day_start AND cart AND event_type = 'create') AS o,
  EXISTS (SELECT 1 FROM h JOIN e ON e."user" = h."user" AND e.day_start = h.day_start AND e.ts_ms >= h.ts_ms
                          JOIN e p ON p."user" = h."user" AND p.day_start = h.day_start AND p.ts_ms >= e.ts_ms
          WHERE h."user" = u."user" AND h.day_start = u.day_start AND cart AND e.event_type = 'create'
            AND p.event_type = 'pay') AS p FROM u)
SELECT day_start, count(*) AS visitors, count(*) FILTER (c) AS cart_users, count(*) FILTER (o) AS order_users,
       count(*) FILTER (p) AS paid_users FROM f GROUP BY 1
"""


def order_page_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and page, the new orders whose buyers viewed it in the 15 minutes before, and those it was the last page for."""
    clicks = read_table(spark, tables_dir, "page_hits").where(F.col("user").isNotNull() & F.col("url").isNotNull()).select(
        "user", url_path("url").alias("action"), F.col("ts_ms").alias("ts"), F.col("seq").alias("tie"))
    placed = read_table(spark, tables_dir, "order_events").where("event_type = 'create' AND order_id IS NOT NULL").groupBy("order_id").agg(
        F.min(F.struct("ts_ms", "event_id", "user_id")).alias("first"))
    orders = placed.select(F.col("first.user_id").alias("user"), F.col("first.ts_ms").alias("ts"))
    return credited_outcomes(clicks, orders, 900_000, _DAY_MS).toDF("day_start", "path", "orders", "last_orders")


ORDER_PAGE_CREDIT_SQL = """
WITH o AS (SELECT order_id, arg_min(user_id, (ts_ms, event_id)) AS "user", min(ts_ms) AS ts FROM order_events
           WHERE event_type = 'create' AND order_id IS NOT NULL GROUP BY 1),
v AS (SELECT order_id, ts - ts % 86400000 AS day_start, string_split(url, '?')[1] AS path,
             row_number() OVER (PARTITION BY order_id ORDER BY ts_ms DESC, seq DESC) AS back
      FROM o JOIN page_hits h ON h."user" = o."user" AND h.ts_ms <= o.ts AND h.ts_ms > o.ts - 900000 WHERE url IS NOT NULL)
SELECT day_start, path, count(DISTINCT order_id) AS orders, count(*) FILTER (back = 1) AS last_orders FROM v GROUP BY 1, 2
"""


def session_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct pages of every session (1 s without a click ends it) in the order of their first visit.

    Visits of a page are reduced to the first ahead of the shuffle, so a session costs a row per page.
    """
    clicks = read_table(spark, tables_dir, "page_hits").where(F.col("user").isNotNull())
    tagged = W.with_session_start(clicks.select("user", "url", "ts_ms", "seq"), "user", "ts_ms", "seq", 1_000)
    first = tagged.groupBy("user", "session_start", url_path("url").alias("path")).agg(
        F.min(F.struct("ts_ms", "seq")).alias("first"))
    visits = F.sort_array(F.collect_list(F.when(F.col("path").isNotNull(), F.struct("first", "path"))))
    return first.groupBy("user", "session_start").agg(F.transform(visits, lambda v: v["path"]).alias("pages"))


SESSION_PAGES_SQL = """
WITH o AS (SELECT *, lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) AS prev
           FROM page_hits WHERE "user" IS NOT NULL),
s AS (SELECT *, string_split(url, '?')[1] AS path, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 1000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY "user" ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o),
t AS (SELECT *, min(ts_ms) OVER (PARTITION BY "user", sid) AS session_start,
             row_number() OVER (PARTITION BY "user", sid, path ORDER BY ts_ms, seq) AS visit FROM s)
SELECT "user", session_start,
       coalesce(list(path ORDER BY ts_ms, seq) FILTER (visit = 1 AND path IS NOT NULL), []::VARCHAR[]) AS pages
FROM t GROUP BY 1, 2
"""


def payment_platform_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment platform and hour, how long provider notices lag behind the app's reports of the same orders."""
    platform = F.lower(F.trim("platform")).alias("platform")
    notices = read_table(spark, tables_dir, "provider_payments").groupBy(platform, "order_id").agg(F.min("ts_ms").alias("notice_ts"))
    reports = read_table(spark, tables_dir, "app_payments").groupBy("order_id").agg(F.min("ts_ms").alias("report_ts"))
    delays = notices.join(reports, "order_id").select(
        "platform", floor_start("notice_ts", _HOUR_MS).alias("hour_start"), (F.col("notice_ts") - F.col("report_ts")).alias("delay"))
    return exact_percentiles(delays, ["platform", "hour_start"], "delay", {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99})


PAYMENT_PLATFORM_LATENCY_SQL = """
WITH p AS (SELECT lower(trim(platform, ' ')) AS platform, order_id, min(ts_ms) AS notice FROM provider_payments GROUP BY 1, 2),
a AS (SELECT order_id, min(ts_ms) AS report FROM app_payments GROUP BY 1)
SELECT platform, notice - notice % 3600000 AS hour_start, count(*) AS cnt,
       quantile_disc(notice - report, 0.5) AS p50_ms, quantile_disc(notice - report, 0.95) AS p95_ms,
       quantile_disc(notice - report, 0.99) AS p99_ms
FROM p JOIN a USING (order_id) GROUP BY 1, 2
"""
