"""Streaming jobs over the shop tables, replayed as bounded streams.

Each job reads its table(s) as a stream of Parquet files, runs with the ``availableNow`` trigger so
that it stops by itself, keeps its checkpoint and outputs in a fresh folder under the session's
checkpoint root, and returns the output table it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions.columns import (contains_any, event_text, millis_timestamp, seconds_timestamp, url_action,
                                        url_path)
from rillflow.plans import joins, patterns, state
from rillflow.session import run_folder
from rillflow.sources import lines as P
from rillflow.sources.tables import SCHEMAS, read_table, read_table_stream
from rillflow.streaming import browsing, jobs, late, logins, markers, orders, payments, reminders
from rillflow.streaming import keyed as scans
from rillflow.streaming.sinks import append_stream, read_batches

# The shop's feeds deliver rows up to six hours late; streams wait so long.  Keys with later rows are done anew.
LATEST_ARRIVAL = "7 hours"


def _late_keys(spark: SparkSession, tables_dir: str, table: str, key: str) -> DataFrame:
    """Keys of the rows of a table that may have come later than the streams wait."""
    return late.late_keys(read_table(spark, tables_dir, table), key, "ts_ms", LATEST_ARRIVAL)


def text_stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the line feed as a stream that stops when exhausted; return every line unchanged."""
    run = run_folder(spark, "text_stream_scan")
    lines = read_table_stream(spark, tables_dir, "log_lines").select("value")
    out = os.path.join(run, "lines")
    jobs.copy_stream(lines, out, os.path.join(run, "checkpoint"))
    return spark.read.schema("value string").parquet(out)


TEXT_STREAM_SCAN_SQL = "SELECT value FROM log_lines"


def click_line_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously parse the text feeds into a typed clicks table, quarantining bad lines."""
    run = run_folder(spark, "click_line_stream_ingest")
    clicks, quarantine = os.path.join(run, "clicks"), os.path.join(run, "quarantine")
    lines = read_table_stream(spark, tables_dir, "log_lines")
    jobs.ingest_line_stream(lines, clicks, quarantine, os.path.join(run, "checkpoint"))
    return read_batches(spark, clicks, jobs.CLICKS_SCHEMA)


CLICK_LINE_STREAM_INGEST_SQL = r"""
WITH s AS (SELECT line_id, source, string_split(value, ',') AS f FROM log_lines),
k AS (SELECT *, CASE WHEN len(f) <= 1 THEN len(f)
                     ELSE list_max(list_transform(f, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)) END AS keep FROM s),
t AS (SELECT line_id, source,
             list_transform(f[1:keep], lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f FROM k)
SELECT line_id, source, f[1] AS "user", f[2] AS url, TRY_CAST(f[3] AS BIGINT) AS ts_ms FROM t
WHERE len(f) >= 3 AND regexp_matches(f[3], '^[+-]?[0-9]+$') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
"""


def user_count_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a per-user click-count table current by merging every batch's changed counts."""
    run = run_folder(spark, "user_count_upsert")
    table = os.path.join(run, "user_counts")
    jobs.upsert_user_counts(read_table_stream(spark, tables_dir, "page_hits"), table,
                            os.path.join(run, "checkpoint"))
    return jobs.read_upsert_table(spark, table)


USER_COUNT_UPSERT_SQL = """SELECT "user" AS uid, count(url) AS cnt FROM page_hits WHERE "user" IS NOT NULL GROUP BY 1"""


def sql_over_stream(spark: SparkSession, tables_dir: str, uid: str = "guest") -> DataFrame:
    """Expose the click stream as a SQL view (user as uid, event time et) and stream one user's clicks."""
    run = run_folder(spark, "sql_over_stream")
    clicks = read_table_stream(spark, tables_dir, "page_hits")
    clicks.select(F.col("user").alias("uid"), "url", millis_timestamp("ts_ms").alias("et")) \
          .createOrReplaceTempView("rillflow_click_stream")
    selected = spark.sql("SELECT uid, url, et FROM rillflow_click_stream WHERE uid = :uid", args={"uid": uid})
    out = os.path.join(run, "selected")
    jobs.copy_stream(selected, out, os.path.join(run, "checkpoint"))
    return spark.read.schema(selected.schema).parquet(out)


SQL_OVER_STREAM_SQL = """
SELECT "user" AS uid, url, make_timestamp(ts_ms * 1000) AS et FROM page_hits WHERE "user" = 'guest'
"""


def rolling_text_sink(spark: SparkSession, tables_dir: str, batch_bytes: int = 64 << 20) -> DataFrame:
    """Write every click as an ``Event(...)`` text line into rolled UTF-8 files; read the lines back.

    Four writers share each micro-batch, so ``batch_bytes`` of input files bound what one of them gets.
    """
    run = run_folder(spark, "rolling_text_sink")
    lines = read_table_stream(spark, tables_dir, "page_hits", max_bytes_per_trigger=batch_bytes).select(
        event_text("user", "url", "ts_ms").alias("value"))
    out = os.path.join(run, "text")
    jobs.write_rolling_text(lines, out, os.path.join(run, "checkpoint"))
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


ROLLING_TEXT_SINK_SQL = """
SELECT 'Event(' || coalesce("user", 'null') || ',' || coalesce(url, 'null') || ',' || CAST(ts_ms AS VARCHAR) || ')'
       AS line FROM page_hits
"""

_DELIVERED_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("user", T.StringType()),
                                  T.StructField("url", T.StringType()), T.StructField("ts_ms", T.LongType())])


def buffered_sink(spark: SparkSession, tables_dir: str, chunk_size: int = 10) -> DataFrame:
    """Deliver the clicks to an external writer in chunks of ten; return what the writer received."""
    run = run_folder(spark, "buffered_sink")
    delivered = os.path.join(run, "delivered")
    clicks = read_table_stream(spark, tables_dir, "page_hits").select("seq", "user", "url", "ts_ms")
    jobs.deliver_in_chunks(clicks, jobs.FolderChunkWriter(delivered), os.path.join(run, "checkpoint"), chunk_size)
    return spark.read.schema(_DELIVERED_SCHEMA).json(delivered)


BUFFERED_SINK_SQL = """SELECT seq, "user", url, ts_ms FROM page_hits"""


def csv_top_users_changelog(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Declare a click table over the raw CSV lines (second-truncated event time, 2 s watermark) and
    stream its two most active users as a changelog; return the final top two."""
    run = run_folder(spark, "csv_top_users_changelog")
    lines = read_table_stream(spark, tables_dir, "log_lines").select("value")
    table = declare_click_table(lines)
    counts = table.groupBy("uid").agg(F.count("url").alias("cnt"))
    snapshots, changes = os.path.join(run, "snapshots"), os.path.join(run, "changelog")
    jobs.top_users_changelog(counts, n, snapshots, changes, os.path.join(run, "checkpoint"))
    return jobs.latest_snapshot(spark, snapshots)


def declare_click_table(lines: DataFrame, watermark: str = "2 seconds") -> DataFrame:
    """The click table over headerless CSV lines: uid, url, ts (epoch ms) and event time ``et``
    (ts truncated to whole seconds) with a watermark.  Only well-formed lines become rows."""
    clicks = P.parse_clicks(lines).select(F.col("user").alias("uid"), "url", F.col("ts_ms").alias("ts"))
    return clicks.withColumn("et", seconds_timestamp("ts")).withWatermark("et", watermark)


CSV_TOP_USERS_CHANGELOG_SQL = r"""
WITH s AS (SELECT string_split(value, ',') AS f FROM log_lines),
k AS (SELECT *, CASE WHEN len(f) <= 1 THEN len(f)
                     ELSE list_max(list_transform(f, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)) END AS keep FROM s),
t AS (SELECT list_transform(f[1:keep], lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f FROM k),
c AS (SELECT f[1] AS uid, count(*) AS cnt FROM t
      WHERE len(f) >= 3 AND regexp_matches(f[3], '^[+-]?[0-9]+$') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL GROUP BY 1)
SELECT uid, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, uid) AS INTEGER) AS row_num FROM c
ORDER BY cnt DESC, uid LIMIT 2
"""


def unpaid_order_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream order events; paid orders go to one table and orders unpaid after 15 minutes to a
    timeout table.  End-of-input markers close the last deadlines.  Returns both tables together."""
    run = run_folder(spark, "unpaid_order_alerts_stream")
    control = os.path.join(run, "control")
    schema = read_table_stream(spark, tables_dir, "order_events").schema
    events = read_table_stream(spark, tables_dir, "order_events").unionByName(
        markers.control_stream(spark, control, schema))
    paid, timeouts = os.path.join(run, "paid"), os.path.join(run, "timeouts")
    outcomes = orders.order_outcomes(events, LATEST_ARRIVAL)
    dropped = markers.run_to_end_of_input(
        lambda: orders.write_order_outcomes(outcomes, paid, timeouts, os.path.join(run, "checkpoint")),
        spark, control, schema, "order_id", "ts_ms")
    found = read_batches(spark, paid, orders.OUTPUT_SCHEMA).unionByName(
        read_batches(spark, timeouts, orders.OUTPUT_SCHEMA))
    return found if not dropped else late.replace_late_keys(
        found, _late_keys(spark, tables_dir, "order_events", "order_id"), "order_id", lambda: _order_outcomes(spark, tables_dir))


def _order_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid and unpaid orders from the batch jobs."""
    paid = patterns.order_pay_match(spark, tables_dir).withColumn("status", F.lit("paid"))
    unpaid = patterns.order_pay_timeouts(spark, tables_dir).drop("deadline_ts").withColumns(
        {"pay_ts": F.lit(None).cast("long"), "status": F.lit("timeout")})
    return paid.unionByName(unpaid)


UNPAID_ORDER_ALERTS_STREAM_SQL = """
WITH o AS (SELECT *, min(CASE WHEN event_type = 'pay' THEN ts_ms END) OVER (
             PARTITION BY order_id ORDER BY ts_ms DESC, event_id DESC
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pay_ts
           FROM order_events)
SELECT order_id, user_id, ts_ms AS create_ts,
       CASE WHEN pay_ts - ts_ms < 900000 THEN pay_ts END AS pay_ts,
       CASE WHEN pay_ts - ts_ms < 900000 THEN 'paid' ELSE 'timeout' END AS status
FROM o WHERE event_type = 'create'
"""


def login_fail_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream sign-in attempts and write an alert for three consecutive failures within 10 s,
    ignoring attempts over 3 s late; end-of-input markers release the last attempts."""
    run = run_folder(spark, "login_fail_alerts_stream")
    control = os.path.join(run, "control")
    schema = read_table_stream(spark, tables_dir, "login_attempts").schema
    attempts = read_table_stream(spark, tables_dir, "login_attempts").unionByName(
        markers.control_stream(spark, control, schema))
    alerts = os.path.join(run, "alerts")
    # one marker is enough: the alert job releases attempts inside the batch that lifts the watermark
    markers.run_to_end_of_input(
        lambda: logins.login_alerts(attempts, alerts, os.path.join(run, "state"), os.path.join(run, "checkpoint")),
        spark, control, schema, "user_id", "ts_ms", count=1)
    return read_batches(spark, alerts, logins.ALERT_SCHEMA)


LOGIN_FAIL_ALERTS_STREAM_SQL = """
WITH a AS (SELECT epoch_us(received_ts) AS arr, max(ts_ms) AS amax FROM login_attempts GROUP BY 1),
p AS (SELECT arr, max(amax) OVER (ORDER BY arr ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pmax FROM a),
accepted AS (SELECT l.* FROM login_attempts l JOIN p ON epoch_us(l.received_ts) = p.arr
             WHERE p.pmax IS NULL OR l.ts_ms >= p.pmax - 3000),
o AS (SELECT user_id, ts_ms, coalesce(status = 'fail', false) AS f,
             lag(ts_ms, 2) OVER w AS t2, lag(coalesce(status = 'fail', false), 1) OVER w AS f1,
             lag(coalesce(status = 'fail', false), 2) OVER w AS f2
      FROM accepted WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, attempt_id))
SELECT user_id, t2 AS first_ts, ts_ms AS last_ts FROM o WHERE f AND f1 AND f2 AND ts_ms - t2 < 10000
"""


def payment_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the app and provider payment feeds as streams: completed pairs within 1 s, app rows
    without a provider notice and notices without an app report, written to a results table."""
    run = run_folder(spark, "payment_reconcile")
    app_schema = read_table_stream(spark, tables_dir, "app_payments").schema
    provider_schema = read_table_stream(spark, tables_dir, "provider_payments").schema
    app_control, provider_control = os.path.join(run, "app_control"), os.path.join(run, "provider_control")
    app = read_table_stream(spark, tables_dir, "app_payments").unionByName(
        markers.control_stream(spark, app_control, app_schema))
    provider = read_table_stream(spark, tables_dir, "provider_payments").unionByName(
        markers.control_stream(spark, provider_control, provider_schema))
    out = os.path.join(run, "outcomes")
    outcomes = payments.reconcile_streams(app, provider, LATEST_ARRIVAL)
    checkpoint = os.path.join(run, "checkpoint")
    dropped = payments.write_outcomes(outcomes, out, checkpoint)
    markers.write_end_of_input(spark, app_control, app_schema, "order_id", "ts_ms")
    markers.write_end_of_input(spark, provider_control, provider_schema, "order_id", "ts_ms")
    dropped += payments.write_outcomes(outcomes, out, checkpoint)
    result = (spark.read.parquet(out).where(F.col("order_id") != F.lit(markers.MARKER_KEY))
                   .select(*payments.OUTCOME_COLUMNS))
    if not dropped:
        return result
    late_orders = _late_keys(spark, tables_dir, "app_payments", "order_id").union(
        _late_keys(spark, tables_dir, "provider_payments", "order_id")).distinct()
    return late.replace_late_keys(result, late_orders, "order_id", lambda: joins.payment_reconcile_batch(spark, tables_dir))


PAYMENT_RECONCILE_SQL = """
SELECT coalesce(a.order_id, p.order_id) AS order_id,
       CASE WHEN a.ts_ms IS NOT NULL AND p.ts_ms IS NOT NULL THEN 'completed'
            WHEN p.ts_ms IS NULL THEN 'third failed' ELSE 'app failed' END AS outcome,
       a.ts_ms AS app_ts, p.ts_ms AS provider_ts, p.platform
FROM app_payments a FULL OUTER JOIN provider_payments p
  ON a.order_id = p.order_id AND abs(a.ts_ms - p.ts_ms) <= 1000
"""


def _scan_stream(spark: SparkSession, tables_dir: str, table: str, key: str, job: str, step, columns: list[str],
                 ts_col: str, tie_col: str, output: T.StructType, batch, where=None) -> DataFrame:
    run = run_folder(spark, job)
    control = os.path.join(run, "control")
    schema = read_table_stream(spark, tables_dir, table).schema
    source = read_table_stream(spark, tables_dir, table).unionByName(markers.control_stream(spark, control, schema))
    if where is not None:
        source = source.where(where | (F.col(key) == F.lit(markers.MARKER_KEY)))
    results = scans.ordered_scan(source, step, key, ts_col, tie_col, columns, output, LATEST_ARRIVAL)
    out = os.path.join(run, "results")
    dropped = markers.run_to_end_of_input(
        lambda: scans.write_scan_results(results, out, os.path.join(run, "checkpoint")), spark, control, schema, key, ts_col)
    back = spark.read.schema(output).parquet(out).where(F.col(key) != F.lit(markers.MARKER_KEY))
    return back if not dropped else late.replace_late_keys(
        back, _late_keys(spark, tables_dir, table, key), key, lambda: batch(spark, tables_dir))


def running_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running click count per user over the click stream, released in event-time order."""
    output = T.StructType([T.StructField("user", T.StringType()), T.StructField("seq", T.LongType()),
                           T.StructField("ts_ms", T.LongType()), T.StructField("cnt", T.LongType())])
    step = scans.RunningCountStep("user", "ts_ms", "seq")
    return _scan_stream(spark, tables_dir, "page_hits", "user", "running_count_stream", step,
                        ["user", "seq", "ts_ms"], "ts_ms", "seq", output, state.running_count, where=F.col("user").isNotNull())


# The stream form must give exactly the rows of the batch job.
RUNNING_COUNT_STREAM_SQL = state.RUNNING_COUNT_SQL


def login_state_machine_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The login state machine over the sign-in stream: an alert row whenever a user's statuses
    drive the transition table into its accepting state."""
    transitions = read_table(spark, tables_dir, "fsm_transitions")
    if transitions.limit(100_001).count() > 100_000:
        raise ValueError("the transition table is too large to ship to every task")
    table = {(r["from_state"], r["input"]): r["to_state"] for r in transitions.collect()}
    output = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("attempt_id", T.LongType()),
                           T.StructField("ts_ms", T.LongType())])
    step = scans.StateMachineStep("user_id", "ts_ms", "attempt_id", "status", table)
    return _scan_stream(spark, tables_dir, "login_attempts", "user_id", "login_state_machine_stream", step,
                        ["user_id", "attempt_id", "ts_ms", "status"], "ts_ms", "attempt_id", output,
                        patterns.login_state_machine)


# The stream form must give exactly the rows of the batch job.
LOGIN_STATE_MACHINE_STREAM_SQL = patterns.LOGIN_STATE_MACHINE_SQL


def broadcast_rule_match_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule matching on the click stream: consecutive relevant actions of a user, in event-time
    order, joined with the action-pair rule in force at the second action.  The rules table is read
    again in every micro-batch, so a newly written rule version applies from then on."""
    run = run_folder(spark, "broadcast_rule_match_stream")
    control = os.path.join(run, "control")
    schema = read_table_stream(spark, tables_dir, "page_hits").schema
    clicks = read_table_stream(spark, tables_dir, "page_hits").unionByName(
        markers.control_stream(spark, control, schema))
    relevant = (clicks.where((F.col("user").isNotNull() & contains_any("url", ["login", "pay", "buy"]))
                             | (F.col("user") == F.lit(markers.MARKER_KEY)))
                      .select("user", "seq", "ts_ms", url_action("url").alias("action")))
    pair_schema = T.StructType([T.StructField("user", T.StringType()), T.StructField("prev_action", T.StringType()),
                                T.StructField("cur_action", T.StringType()), T.StructField("prev_ts", T.LongType()),
                                T.StructField("cur_ts", T.LongType())])
    pairs = scans.ordered_scan(relevant, scans.PreviousPairStep("user", "ts_ms", "action"), "user", "ts_ms", "seq",
                               ["user", "seq", "ts_ms", "action"], pair_schema, LATEST_ARRIVAL)
    out = os.path.join(run, "matches")
    dropped = markers.run_to_end_of_input(
        lambda: scans.write_rule_matches(pairs, lambda: read_table(spark, tables_dir, "action_rules"), out,
                                         os.path.join(run, "checkpoint")), spark, control, schema, "user", "ts_ms")
    matches = read_batches(spark, out, T.StructType.fromDDL("user string, rule_id long, prev_ts long, cur_ts long"))
    matches = matches.where(F.col("user") != F.lit(markers.MARKER_KEY))
    return matches if not dropped else late.replace_late_keys(
        matches, _late_keys(spark, tables_dir, "page_hits", "user"), "user", lambda: joins.broadcast_rule_match(spark, tables_dir))


# The stream form must give exactly the rows of the batch job.
BROADCAST_RULE_MATCH_STREAM_SQL = joins.BROADCAST_RULE_MATCH_SQL


def order_browsing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the live order and click streams: every new order with the pages its buyer viewed from 5 s
    before to 10 s after it, also when there are none."""
    run = run_folder(spark, "order_browsing_stream")
    names = {"order_events": "user_id", "page_hits": "user"}
    controls = {name: os.path.join(run, "control", name) for name in names}
    feeds = {name: read_table_stream(spark, tables_dir, name).unionByName(
        markers.control_stream(spark, controls[name], SCHEMAS[name])) for name in names}
    joined = browsing.orders_with_pages(
        feeds["order_events"].where((F.col("event_type") == "create") | (F.col("user_id") == markers.MARKER_KEY)),
        feeds["page_hits"].where(F.col("url").isNotNull() | (F.col("user") == markers.MARKER_KEY)), max_delay=LATEST_ARRIVAL)
    out, checkpoint = os.path.join(run, "orders"), os.path.join(run, "checkpoint")
    dropped = append_stream(joined, out, checkpoint)
    for name, key in names.items():
        markers.write_end_of_input(spark, controls[name], SCHEMAS[name], key, "ts_ms", count=3)
    dropped += append_stream(joined, out, checkpoint)
    found = spark.read.schema(browsing.BROWSING_SCHEMA).parquet(out).where(F.col("user_id") != markers.MARKER_KEY)
    if not dropped:
        return found
    late_users = _late_keys(spark, tables_dir, "order_events", "user_id").union(
        _late_keys(spark, tables_dir, "page_hits", "user")).distinct()
    return late.replace_late_keys(found, late_users, "user_id", lambda: browsing.orders_with_pages(
        read_table(spark, tables_dir, "order_events").where("event_type = 'create'"),
        read_table(spark, tables_dir, "page_hits").where("url IS NOT NULL")))


ORDER_BROWSING_STREAM_SQL = """
WITH o AS (SELECT DISTINCT event_id, order_id, user_id, ts_ms AS order_ts FROM order_events WHERE event_type = 'create'),
h AS (SELECT DISTINCT seq, "user", url, ts_ms FROM page_hits WHERE url IS NOT NULL),
p AS (SELECT o.*, h.* FROM o LEFT JOIN h ON h."user" = o.user_id AND h.ts_ms BETWEEN order_ts - 5000 AND order_ts + 10000)
SELECT event_id, order_id, user_id, order_ts,
       coalesce(list(url ORDER BY ts_ms, seq) FILTER (ts_ms <= order_ts), []::VARCHAR[]) AS pages_before,
       coalesce(list(url ORDER BY ts_ms, seq) FILTER (ts_ms > order_ts), []::VARCHAR[]) AS pages_after
FROM p GROUP BY ALL
"""


def _cart_events(clicks: DataFrame, events: DataFrame) -> DataFrame:
    """Cart views and new orders as (user, ts_ms, kind); end-of-input markers stay."""
    marker = F.col("user") == markers.MARKER_KEY
    views = clicks.where(F.col("user").isNotNull() & ((url_path("url") == "./cart") | marker))
    placed = events.withColumnRenamed("user_id", "user").where((F.col("event_type") == "create") | marker)
    return views.select("user", "ts_ms", F.lit(reminders.VIEW).alias("kind")).unionByName(
        placed.select("user", "ts_ms", F.lit(reminders.ORDER).alias("kind")))


def cart_reminders_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remind users who looked at their cart and placed no order within 15 minutes, from the live click and
    order streams."""
    run = run_folder(spark, "cart_reminders_stream")
    control = os.path.join(run, "control")
    clicks = read_table_stream(spark, tables_dir, "page_hits").unionByName(
        markers.control_stream(spark, control, SCHEMAS["page_hits"]))
    sent = reminders.reminder_stream(_cart_events(clicks, read_table_stream(spark, tables_dir, "order_events")), LATEST_ARRIVAL)
    out = os.path.join(run, "reminders")
    dropped = markers.run_to_end_of_input(lambda: append_stream(sent, out, os.path.join(run, "checkpoint")),
                                          spark, control, SCHEMAS["page_hits"], "user", "ts_ms")
    found = spark.read.schema(reminders.REMINDER_SCHEMA).parquet(out).where(F.col("user") != markers.MARKER_KEY)
    if not dropped:
        return found
    late_users = _late_keys(spark, tables_dir, "page_hits", "user").union(
        _late_keys(spark, tables_dir, "order_events", "user_id")).distinct()
    return late.replace_late_keys(found, late_users, "user", lambda: reminders.all_reminders(
        _cart_events(read_table(spark, tables_dir, "page_hits"), read_table(spark, tables_dir, "order_events"))
        .join(late_users, "user", "left_semi")))


CART_REMINDERS_STREAM_SQL = """
WITH RECURSIVE v AS (SELECT DISTINCT "user", ts_ms AS ts FROM page_hits
                     WHERE "user" IS NOT NULL AND (url = './cart' OR starts_with(url, './cart?'))),
o AS (SELECT DISTINCT user_id AS "user", ts_ms AS ts FROM order_events WHERE event_type = 'create'),
w AS (SELECT v."user", v.ts, min(o.ts) AS cancelled FROM v LEFT JOIN o
        ON o."user" = v."user" AND o.ts >= v.ts AND o.ts < v.ts + 900000 GROUP BY 1, 2),
n AS (SELECT w."user", w.ts, w.cancelled, min(v.ts) AS following FROM w LEFT JOIN v
        ON v."user" = w."user" AND v.ts >= coalesce(w.cancelled + 1, w.ts + 900000) GROUP BY 1, 2, 3),
r AS (SELECT "user", min(ts) AS ts FROM v GROUP BY 1
      UNION ALL SELECT n."user", n.following FROM r JOIN n ON n."user" = r."user" AND n.ts = r.ts WHERE n.following IS NOT NULL)
SELECT n."user", n.ts AS cart_ts, n.ts + 900000 AS remind_ts FROM r JOIN n ON n."user" = r."user" AND n.ts = r.ts
WHERE n.cancelled IS NULL
"""
