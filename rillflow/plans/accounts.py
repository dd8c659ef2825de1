"""Reports on accounts and their orders: attacks on sign-ins, returning users, settled orders, traffic per day."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.functions.columns import floor_start, url_path
from rillflow.operators import keyed as K
from rillflow.operators import windows as W
from rillflow.session import run_folder
from rillflow.sources.tables import read_table

_DAY_MS = 86_400_000


def login_fail_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three consecutive failed sign-ins from one address within 10 s, whichever accounts they tried.

    A proxy shared by many people is cut into time chunks, each of which looks back into the one before.
    """
    attempts = read_table(spark, tables_dir, "gateway_logins").dropDuplicates(["attempt_id"]).select(
        "ip", "attempt_id", "user_id", "ts_ms", F.coalesce(F.col("status") == "fail", F.lit(False)).alias("failed"))
    rows = K.with_previous_values(attempts, "ip", "ts_ms", "attempt_id", ["ts_ms", "user_id", "failed"], 2)
    hit = F.col("failed") & F.col("prev1_failed") & F.col("prev2_failed") & (F.col("ts_ms") - F.col("prev2_ts_ms") < 10_000)
    return rows.where(hit).select("ip", "attempt_id", F.col("prev2_ts_ms").alias("first_ts"), F.col("ts_ms").alias("last_ts"),
                                  F.size(F.array_distinct(F.array("user_id", "prev1_user_id", "prev2_user_id"))).alias("n_users"))


LOGIN_FAIL_BY_IP_SQL = """
WITH a AS (SELECT DISTINCT ip, attempt_id, user_id, ts_ms, coalesce(status = 'fail', false) AS f FROM gateway_logins),
p AS (SELECT *, lag(ts_ms, 2) OVER w AS first_ts, f AND lag(f) OVER w AND lag(f, 2) OVER w AS hit,
             len(list_distinct([user_id, lag(user_id) OVER w, lag(user_id, 2) OVER w])) AS n
      FROM a WINDOW w AS (PARTITION BY ip ORDER BY ts_ms, attempt_id))
SELECT ip, attempt_id, first_ts, ts_ms AS last_ts, CAST(n AS INTEGER) AS n_users FROM p WHERE hit AND ts_ms - first_ts < 10000
"""


def account_breakins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-ins that succeeded right after three or more straight failures, with the orders placed before the next one.

    Failures are grouped with the attempt that ends their run, and orders with the latest sign-in before them.
    Both come from running values over time chunks, so an account under attack is spread over many tasks.
    """
    entrances = ["login_attempts", "gateway_logins"]
    attempts = None
    for number, name in enumerate(entrances):
        rows = read_table(spark, tables_dir, name).dropDuplicates(["attempt_id"]).select(
            "user_id", "ts_ms", "ip", "status", F.struct(F.lit(0).alias("kind"), F.lit(number).alias("entrance"),
                                                         F.col("attempt_id").alias("id")).alias("at"))
        attempts = rows if attempts is None else attempts.unionByName(rows)
    ends = F.coalesce(F.col("status") != "fail", F.lit(True)).cast("int")
    runs = K.with_running_totals(attempts.withColumn("ends", ends), "user_id", "ts_ms", "at", "_n", sum_of="ends", sum_col="run")
    failed = F.col("ends") == 0
    ended = runs.groupBy("user_id", (F.col("run") - F.col("ends")).alias("run")).agg(
        F.count(F.when(failed, 1)).alias("fails"), F.min(F.when(failed, F.col("ts_ms"))).alias("first_fail_ts"),
        F.max(F.when(~failed, F.struct("ts_ms", "at", "ip", "status"))).alias("end"))
    breakins = ended.where((F.col("fails") >= 3) & (F.col("end.status") == "success"))

    logins = attempts.where("status = 'success'").select("user_id", "ts_ms", "at", F.struct("ts_ms", "at").alias("login"),
                                                         F.lit(None).cast("string").alias("order_id"))
    placed = read_table(spark, tables_dir, "order_events").where("event_type = 'create'").select(
        "user_id", "ts_ms", F.struct(F.lit(1).alias("kind"), F.lit(0).alias("entrance"), F.col("event_id").alias("id")).alias("at"),
        F.lit(None).cast(logins.schema["login"].dataType).alias("login"), "order_id")
    latest = K.with_running_max(logins.unionByName(placed), "user_id", "ts_ms", "at", "login", "latest")
    orders = latest.where(F.col("order_id").isNotNull()).groupBy("user_id", F.col("latest.at").alias("at")).agg(
        F.count_distinct("order_id").alias("orders"))
    return breakins.select("user_id", "fails", "first_fail_ts", "end.*").join(orders, ["user_id", "at"], "left").select(
        F.element_at(F.array(*map(F.lit, entrances)), F.col("at.entrance") + 1).alias("entrance"), F.col("at.id").alias("attempt_id"),
        "user_id", "ip", F.col("ts_ms").alias("login_ts"), "fails", "first_fail_ts", F.coalesce("orders", F.lit(0)).alias("orders"))


ACCOUNT_BREAKINS_SQL = """
WITH a AS (SELECT DISTINCT 0 AS e, attempt_id, user_id, ip, status, ts_ms FROM login_attempts
           UNION ALL SELECT DISTINCT 1, attempt_id, user_id, ip, status, ts_ms FROM gateway_logins),
r AS (SELECT *, count(*) FILTER (status IS DISTINCT FROM 'fail') OVER (PARTITION BY user_id ORDER BY ts_ms, e, attempt_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run FROM a),
f AS (SELECT user_id, run, count(*) AS fails, min(ts_ms) AS first_fail_ts FROM r WHERE status = 'fail' GROUP BY 1, 2),
s AS (SELECT *, lead(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, e, attempt_id) AS following FROM r WHERE status = 'success')
SELECT CASE e WHEN 0 THEN 'login_attempts' ELSE 'gateway_logins' END AS entrance, attempt_id, user_id, ip, ts_ms AS login_ts,
       fails, first_fail_ts, (SELECT count(DISTINCT order_id) FROM order_events o WHERE o.user_id = s.user_id
         AND event_type = 'create' AND o.ts_ms >= s.ts_ms AND (following IS NULL OR o.ts_ms < following)) AS orders
FROM s JOIN f USING (user_id, run) WHERE fails >= 3
"""


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users who first came on a day, how many came back on each later day."""
    days = read_table(spark, tables_dir, "page_hits").where(F.col("user").isNotNull()).select(
        "user", floor_start("ts_ms", _DAY_MS).alias("day")).distinct()
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user")))  # a row per day of a user
    later = ((F.col("day") - F.col("first_day")) / _DAY_MS).cast("int").alias("days_later")
    users = first.groupBy("first_day", later).agg(F.count(F.lit(1)).alias("users"))
    return users.select("first_day", "days_later", F.max("users").over(Window.partitionBy("first_day")).alias("new_users"), "users")


USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT "user", ts_ms // 86400000 AS d FROM page_hits WHERE "user" IS NOT NULL),
f AS (SELECT "user", min(d) AS f FROM d GROUP BY 1), n AS (SELECT f, count(*) AS new_users FROM f GROUP BY 1)
SELECT f * 86400000 AS first_day, CAST(d - f AS INTEGER) AS days_later, new_users, count(*) AS users
FROM d JOIN f USING ("user") JOIN n USING (f) GROUP BY ALL
"""


def order_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order over order events, app reports and provider notices, telling which side is missing.

    The three tables are reduced together, in one shuffle by order.
    """
    events = read_table(spark, tables_dir, "order_events").withColumn("side", F.lit("shop"))
    both = events
    for side, name in (("app", "app_payments"), ("provider", "provider_payments")):
        both = both.unionByName(read_table(spark, tables_dir, name).select("order_id", "ts_ms", F.lit(side).alias("side")),
                                allowMissingColumns=True)

    def earliest(condition):
        return F.min(F.when(condition, F.col("ts_ms")))

    sides = both.groupBy("order_id").agg(
        F.min(F.when(F.col("side") == "shop", F.struct("ts_ms", "event_id", "user_id")))["user_id"].alias("user_id"),
        earliest(F.col("event_type") == "create").alias("create_ts"), earliest(F.col("event_type") == "pay").alias("pay_ts"),
        earliest(F.col("side") == "app").alias("app_ts"), earliest(F.col("side") == "provider").alias("provider_ts"))
    took = F.col("pay_ts") - F.col("create_ts")
    app, provider = F.col("app_ts").isNotNull(), F.col("provider_ts").isNotNull()
    return sides.withColumns({
        "on_time": (took >= 0) & (took < 900_000),
        "outcome": F.when(app & provider, "completed").when(app, "third failed").when(provider, "app failed").otherwise("none")})


ORDER_LEDGER_SQL = """
WITH e AS (SELECT order_id, arg_min(user_id, (ts_ms, event_id)) AS user_id, min(ts_ms) FILTER (event_type = 'create') AS create_ts,
                  min(ts_ms) FILTER (event_type = 'pay') AS pay_ts FROM order_events GROUP BY 1),
a AS (SELECT order_id, min(ts_ms) AS app_ts FROM app_payments GROUP BY 1),
p AS (SELECT order_id, min(ts_ms) AS provider_ts FROM provider_payments GROUP BY 1)
SELECT order_id, user_id, create_ts, pay_ts, app_ts, provider_ts, pay_ts - create_ts BETWEEN 0 AND 899999 AS on_time,
       CASE WHEN app_ts IS NULL AND provider_ts IS NULL THEN 'none' WHEN app_ts IS NULL THEN 'app failed'
            WHEN provider_ts IS NULL THEN 'third failed' ELSE 'completed' END AS outcome
FROM e FULL JOIN a USING (order_id) FULL JOIN p USING (order_id)
"""


def daily_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and page: views, visitors, and sessions (1 s without a click ends one) that began or ended there.

    Written as a table partitioned by day.
    """
    clicks = read_table(spark, tables_dir, "page_hits").select("user", "seq", "ts_ms", url_path("url").alias("path"))
    day = floor_start("ts_ms", _DAY_MS).alias("day_start")
    none = F.lit(0).cast("long")
    by_user = clicks.dropDuplicates(["seq"]).where(F.col("path").isNotNull()).groupBy(day, "path", "user").agg(F.count(F.lit(1)).alias("views"))
    viewed = by_user.select("day_start", "path", "views", F.when(F.col("user").isNotNull(), 1).otherwise(0).alias("visitors"),
                            none.alias("entries"), none.alias("exits"))
    # copies of a click lie at the same place of the same session, so they change neither its entry nor its exit
    sessions = W.with_session_start(clicks.where(F.col("user").isNotNull()), "user", "ts_ms", "seq", 1_000)
    page = F.when(F.col("path").isNotNull(), F.struct("ts_ms", "seq", "path"))
    ends = sessions.groupBy("user", "session_start").agg(F.min(page).alias("entry"), F.max(page).alias("exit"))
    turns = ends.where(F.col("entry").isNotNull()).select(F.explode(F.array(
        F.struct(F.col("entry").alias("at"), F.lit(1).alias("entries"), F.lit(0).alias("exits")),
        F.struct(F.col("exit").alias("at"), F.lit(0).alias("entries"), F.lit(1).alias("exits")))).alias("turn")).select(
        floor_start("turn.at.ts_ms", _DAY_MS).alias("day_start"), "turn.at.path", none.alias("views"), none.alias("visitors"),
        "turn.entries", "turn.exits")
    names = ["views", "visitors", "entries", "exits"]
    report = viewed.unionByName(turns).groupBy("day_start", "path").agg(*(F.sum(name).alias(name) for name in names))
    table = os.path.join(run_folder(spark, "daily_traffic_report"), "report")
    report.hint("rebalance", "day_start").write.partitionBy("day_start").parquet(table)
    columns = ["day_start", "path", *names]
    return spark.read.schema("path string, views long, visitors long, entries long, exits long, day_start long").parquet(table).select(*columns)


DAILY_TRAFFIC_REPORT_SQL = """
WITH h AS (SELECT DISTINCT seq, "user", ts_ms, string_split(url, '?')[1] AS path FROM page_hits),
g AS (SELECT *, lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) AS prev FROM h WHERE "user" IS NOT NULL),
s AS (SELECT *, count(*) FILTER (prev IS NULL OR ts_ms - prev > 1000) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) AS sid FROM g),
x AS (SELECT *, row_number() OVER (PARTITION BY "user", sid ORDER BY ts_ms, seq) AS i,
             row_number() OVER (PARTITION BY "user", sid ORDER BY ts_ms DESC, seq DESC) AS j FROM s WHERE path IS NOT NULL),
t AS (SELECT ts_ms // 86400000 AS d, path, count(*) FILTER (i = 1) AS entries, count(*) FILTER (j = 1) AS exits FROM x GROUP BY 1, 2)
SELECT d * 86400000 AS day_start, path, views, visitors, coalesce(entries, 0) AS entries, coalesce(exits, 0) AS exits
FROM (SELECT ts_ms // 86400000 AS d, path, count(*) AS views, count(DISTINCT "user") AS visitors FROM h WHERE path IS NOT NULL GROUP BY 1, 2)
LEFT JOIN t USING (d, path)
"""
