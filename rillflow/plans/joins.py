"""Two-stream joins: payments per window and over all history, reconciliation, orders with page
views, rule matching over consecutive actions, and the union of two click feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.columns import contains_any, millis_timestamp, url_action
from rillflow.operators import joins as J
from rillflow.operators import keyed
from rillflow.sources.lines import parse_clicks
from rillflow.sources.tables import read_table


def _app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_payments")


def _provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "provider_payments")


def payment_window_join(spark: SparkSession, tables_dir: str, size_ms: int = 5_000) -> DataFrame:
    """App and provider payments of the same order in the same 5 s tumbling window."""
    app = _app(spark, tables_dir).select("order_id", F.col("ts_ms").alias("app_ts"))
    provider = _provider(spark, tables_dir).select("order_id", F.col("ts_ms").alias("provider_ts"))
    joined = J.window_join(app, provider, "order_id", "app_ts", "provider_ts", size_ms)
    return joined.select("order_id", "window_start", "app_ts", "provider_ts")


PAYMENT_WINDOW_JOIN_SQL = """
SELECT a.order_id, a.ts_ms - a.ts_ms % 5000 AS window_start, a.ts_ms AS app_ts, p.ts_ms AS provider_ts
FROM app_payments a JOIN provider_payments p
  ON a.order_id = p.order_id AND a.ts_ms - a.ts_ms % 5000 = p.ts_ms - p.ts_ms % 5000
"""


def payment_history_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (app row, provider row) pair of the same order, however far apart in time."""
    app = _app(spark, tables_dir).select("order_id", F.col("ts_ms").alias("app_ts"), F.col("status").alias("app_status"))
    provider = _provider(spark, tables_dir).select(
        "order_id", F.col("ts_ms").alias("provider_ts"), F.col("status").alias("provider_status"), "platform")
    return app.join(provider, "order_id").select(
        "order_id", "app_ts", "app_status", "provider_ts", "provider_status", "platform")


PAYMENT_HISTORY_JOIN_SQL = """
SELECT a.order_id, a.ts_ms AS app_ts, a.status AS app_status, p.ts_ms AS provider_ts,
       p.status AS provider_status, p.platform
FROM app_payments a JOIN provider_payments p ON a.order_id = p.order_id
"""


def reconcile_payments(app: DataFrame, provider: DataFrame, tolerance_ms: int = 1_000) -> DataFrame:
    """Outcome per order: 'completed' pairs, 'third failed' app rows, 'app failed' provider rows."""
    a = app.select("order_id", F.col("ts_ms").alias("app_ts"))
    p = provider.select("order_id", F.col("ts_ms").alias("provider_ts"), "platform")
    joined = J.reconcile(a, p, "order_id", "app_ts", "provider_ts", tolerance_ms)
    outcome = (F.when(F.col("app_ts").isNotNull() & F.col("provider_ts").isNotNull(), F.lit("completed"))
                .when(F.col("provider_ts").isNull(), F.lit("third failed"))
                .otherwise(F.lit("app failed")))
    return joined.select("order_id", outcome.alias("outcome"), "app_ts", "provider_ts", "platform")


def payment_reconcile_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation of the two payment feeds over whole tables (see the streaming job for live feeds)."""
    return reconcile_payments(_app(spark, tables_dir), _provider(spark, tables_dir))


PAYMENT_RECONCILE_BATCH_SQL = """
SELECT coalesce(a.order_id, p.order_id) AS order_id,
       CASE WHEN a.ts_ms IS NOT NULL AND p.ts_ms IS NOT NULL THEN 'completed'
            WHEN p.ts_ms IS NULL THEN 'third failed' ELSE 'app failed' END AS outcome,
       a.ts_ms AS app_ts, p.ts_ms AS provider_ts, p.platform
FROM app_payments a FULL OUTER JOIN provider_payments p
  ON a.order_id = p.order_id AND abs(a.ts_ms - p.ts_ms) <= 1000
"""


def _creates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_events").where(F.col("event_type") == "create")


def order_view_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order creation paired with the same user's page views from 5 s before to 10 s after."""
    orders = _creates(spark, tables_dir).select("order_id", "user_id", F.col("ts_ms").alias("order_ts"))
    views = read_table(spark, tables_dir, "page_hits").where(F.col("user").isNotNull()).select(
        "user", F.col("ts_ms").alias("view_ts"), "url")
    pairs = J.interval_join(orders, views, "user_id", "user", "order_ts", "view_ts", -5_000, 10_000)
    return pairs.select("order_id", "user", "order_ts", "view_ts", "url")


ORDER_VIEW_INTERVAL_JOIN_SQL = """
SELECT o.order_id, h."user", o.ts_ms AS order_ts, h.ts_ms AS view_ts, h.url
FROM order_events o JOIN page_hits h
  ON o.user_id = h."user" AND h.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
WHERE o.event_type = 'create'
"""


def order_view_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and 5 s window, the user's order creations and page views side by side."""
    orders = _creates(spark, tables_dir).select(F.col("user_id").alias("user"), "ts_ms", "event_id", "order_id")
    views = read_table(spark, tables_dir, "page_hits").where(F.col("user").isNotNull()).select(
        "user", "ts_ms", "seq", "url")
    grouped = J.window_cogroup(orders, views, "user", "ts_ms", 5_000,
                               "order_id", ["ts_ms", "event_id"], "url", ["ts_ms", "seq"],
                               left_name="orders", right_name="views")
    return grouped.select("user", "window_start", "orders", "views",
                          F.size("orders").alias("n_orders"), F.size("views").alias("n_views"))


ORDER_VIEW_COGROUP_SQL = """
WITH o AS (SELECT user_id AS "user", ts_ms - ts_ms % 5000 AS window_start,
                  list(order_id ORDER BY ts_ms, event_id, order_id) AS orders
           FROM order_events WHERE event_type = 'create' GROUP BY 1, 2),
v AS (SELECT "user", ts_ms - ts_ms % 5000 AS window_start, list(url ORDER BY ts_ms, seq, url NULLS FIRST) AS views
      FROM page_hits WHERE "user" IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(o."user", v."user") AS "user", coalesce(o.window_start, v.window_start) AS window_start,
       coalesce(o.orders, []::VARCHAR[]) AS orders, coalesce(v.views, []::VARCHAR[]) AS views,
       CAST(len(coalesce(o.orders, []::VARCHAR[])) AS INTEGER) AS n_orders,
       CAST(len(coalesce(v.views, []::VARCHAR[])) AS INTEGER) AS n_views
FROM o FULL OUTER JOIN v ON o."user" = v."user" AND o.window_start = v.window_start
"""


def broadcast_rule_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose two consecutive relevant actions equal the action-pair rule in force at the second."""
    hits = read_table(spark, tables_dir, "page_hits")
    relevant = (hits.where(F.col("user").isNotNull() & contains_any("url", ["login", "pay", "buy"]))
                    .select("user", "seq", "ts_ms", url_action("url").alias("action")))
    prev = keyed.with_previous_values(relevant, "user", "ts_ms", "seq", ["action", "ts_ms"], 1, prefix="prev")
    pairs = (prev.where(F.col("prev1_ts_ms").isNotNull())
                 .select("user", F.col("prev1_action").alias("prev_action"), F.col("action").alias("cur_action"),
                         F.col("prev1_ts_ms").alias("prev_ts"), F.col("ts_ms").alias("cur_ts")))
    rules = J.rule_in_force(read_table(spark, tables_dir, "action_rules"), "valid_from", "rule_id")
    matched = J.match_action_pairs(pairs, rules, "prev_action", "cur_action", millis_timestamp("cur_ts"))
    return matched.select("user", "rule_id", "prev_ts", "cur_ts")


BROADCAST_RULE_MATCH_SQL = """
WITH r AS (SELECT *, lead(valid_from) OVER (ORDER BY valid_from, rule_id) AS valid_to FROM action_rules),
h AS (SELECT "user", seq, ts_ms, string_split_regex(url, '.\\/') AS parts FROM page_hits
      WHERE "user" IS NOT NULL AND (contains(url, 'login') OR contains(url, 'pay') OR contains(url, 'buy'))),
a AS (SELECT "user", seq, ts_ms,
             CASE WHEN len(list_filter(parts[2:], lambda x: x <> '')) > 0 THEN parts[2] END AS action FROM h),
p AS (SELECT "user", ts_ms AS cur_ts, action AS cur_action,
             lag(action) OVER w AS prev_action, lag(ts_ms) OVER w AS prev_ts
      FROM a WINDOW w AS (PARTITION BY "user" ORDER BY ts_ms, seq))
SELECT p."user", r.rule_id, p.prev_ts, p.cur_ts
FROM p JOIN r ON r.valid_from <= make_timestamp(p.cur_ts * 1000)
              AND (r.valid_to IS NULL OR make_timestamp(p.cur_ts * 1000) < r.valid_to)
WHERE p.prev_ts IS NOT NULL AND p.prev_action = r.action1 AND p.cur_action = r.action2
"""


def union_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click table and the clicks parsed from the text feeds as one bag of clicks."""
    hits = read_table(spark, tables_dir, "page_hits").select("user", "url", "ts_ms", F.lit("hits").alias("origin"))
    lines = parse_clicks(read_table(spark, tables_dir, "log_lines")).select(
        "user", "url", "ts_ms", F.lit("lines").alias("origin"))
    return hits.unionByName(lines)


UNION_STREAMS_SQL = r"""
WITH s AS (SELECT string_split(value, ',') AS f FROM log_lines),
k AS (SELECT f, CASE WHEN len(f) <= 1 THEN len(f)
                     ELSE list_max(list_transform(f, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)) END AS keep FROM s),
t AS (SELECT list_transform(f[1:keep], lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f FROM k),
ok AS (SELECT f[1] AS "user", f[2] AS url, TRY_CAST(f[3] AS BIGINT) AS ts_ms FROM t
       WHERE len(f) >= 3 AND regexp_matches(f[3], '^[+-]?[0-9]+$') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL)
SELECT "user", url, ts_ms, 'hits' AS origin FROM page_hits
UNION ALL SELECT "user", url, ts_ms, 'lines' FROM ok
"""
