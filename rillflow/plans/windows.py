"""Windowed click metrics: tumbling, sliding, session, count and global windows.

Windows are half-open ``[start, end)`` on ``ts_ms``, aligned to epoch 0, with bounds in epoch ms.
Every click counts however late it arrived: these are the final results a stream converges to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.columns import epoch_millis
from rillflow.operators import windows as W
from rillflow.sources.tables import read_table

# DuckDB fragment: the start of the epoch-aligned window of a given size holding ts_ms.
_START = "(ts_ms - (((ts_ms % {size}) + {size}) % {size}))"


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_hits").where(F.col("user").isNotNull())


def tumbling_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per user in 5 s tumbling windows, as a sum of ones."""
    ones = _users(spark, tables_dir).select("user", "ts_ms", F.lit(1).cast("bigint").alias("one"))
    framed = W.with_tumbling(ones, "ts_ms", 5_000)
    return framed.groupBy("user", "window_start", "window_end").agg(F.sum("one").alias("cnt"))


TUMBLING_REDUCE_SQL = f"""
SELECT "user", {_START.format(size=5000)} AS window_start, {_START.format(size=5000)} + 5000 AS window_end,
       count(*) AS cnt
FROM page_hits WHERE "user" IS NOT NULL GROUP BY 1, 2, 3
"""


def tumbling_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per user and 10 s tumbling window, with the window bounds."""
    counts = W.windowed_count(_users(spark, tables_dir), ["user"], "ts_ms", 10_000)
    return counts.select("user", "window_start", "window_end", "cnt")


TUMBLING_ACTIVITY_SQL = f"""
SELECT "user", {_START.format(size=10000)} AS window_start, {_START.format(size=10000)} + 10000 AS window_end,
       count(*) AS cnt
FROM page_hits WHERE "user" IS NOT NULL GROUP BY 1, 2, 3
"""


def tumbling_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views of each URL (exact) per 10 s tumbling window."""
    hits = read_table(spark, tables_dir, "page_hits").where(F.col("url").isNotNull())
    counts = W.windowed_count(hits, ["url"], "ts_ms", 10_000, count_col="views")
    return counts.select("url", "window_start", "views")


TUMBLING_PAGE_VIEWS_SQL = f"""
SELECT url, {_START.format(size=10000)} AS window_start, count(*) AS views
FROM page_hits WHERE url IS NOT NULL GROUP BY 1, 2
"""


def tumbling_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and hour, the number of clicks with a URL, written as a SQL group-by over windows."""
    _users(spark, tables_dir).createOrReplaceTempView("rillflow_clicks")
    return spark.sql("""
        SELECT user AS uid,
               unix_millis(w.start) AS window_start, unix_millis(w.end) AS window_end,
               count(url) AS cnt
        FROM (SELECT user, url, window(timestamp_millis(ts_ms), '1 hour') AS w FROM rillflow_clicks)
        GROUP BY user, w""")


TUMBLING_SQL_SQL = f"""
SELECT "user" AS uid, {_START.format(size=3600000)} AS window_start, {_START.format(size=3600000)} + 3600000 AS window_end,
       count(url) AS cnt
FROM page_hits WHERE "user" IS NOT NULL GROUP BY 1, 2, 3
"""


def tumbling_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per 10 s tumbling window, across all users."""
    framed = W.with_tumbling(_users(spark, tables_dir).select("user", "ts_ms"), "ts_ms", 10_000)
    # de-duplicate (window, user) first: a partial aggregate, then one small count per window
    pairs = framed.select("window_start", "window_end", "user").distinct()
    return pairs.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("uv"))


TUMBLING_UNIQUE_USERS_SQL = f"""
SELECT {_START.format(size=10000)} AS window_start, {_START.format(size=10000)} + 10000 AS window_end,
       count(DISTINCT "user") AS uv
FROM page_hits WHERE "user" IS NOT NULL GROUP BY 1, 2
"""


def sliding_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views of each URL in 10 s windows sliding every 2 s."""
    hits = read_table(spark, tables_dir, "page_hits").where(F.col("url").isNotNull())
    counts = W.windowed_count(hits.select("url", "ts_ms"), ["url"], "ts_ms", 10_000, 2_000)
    return counts.select("url", "cnt", "window_start", "window_end")


def _sliding_sql(select: str, where: str, group: str, size: int, slide: int) -> str:
    return f"""
WITH k AS (SELECT *, unnest(generate_series(
              CAST(floor((ts_ms - {size}) / {slide}) AS BIGINT) + 1, CAST(floor(ts_ms / {slide}) AS BIGINT))) AS k
           FROM page_hits WHERE {where}),
w AS (SELECT *, k * {slide} AS window_start, k * {slide} + {size} AS window_end FROM k)
SELECT {select} FROM w GROUP BY {group}
"""


SLIDING_PAGE_VIEWS_SQL = _sliding_sql("url, count(*) AS cnt, window_start, window_end", "url IS NOT NULL",
                                      "url, window_start, window_end", 10000, 2000)


def sliding_pv_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views, distinct users and views per user in 10 s windows sliding every 2 s."""
    framed = W.with_sliding(_users(spark, tables_dir).select("user", "ts_ms"), "ts_ms", 10_000, 2_000)
    per_user = framed.groupBy("window_start", "window_end", "user").agg(F.count(F.lit(1)).alias("n"))
    per_window = per_user.groupBy("window_start", "window_end").agg(
        F.sum("n").alias("pv"), F.count(F.lit(1)).alias("uv"))
    return per_window.withColumn("ratio", F.col("pv").cast("double") / F.col("uv"))


SLIDING_PV_UV_SQL = _sliding_sql(
    'window_start, window_end, count(*) AS pv, count(DISTINCT "user") AS uv, '
    'CAST(count(*) AS DOUBLE) / count(DISTINCT "user") AS ratio',
    '"user" IS NOT NULL', "window_start, window_end", 10000, 2000)


def session_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 1 s-gap event-time sessions with their bounds and click counts."""
    return W.session_counts(_users(spark, tables_dir).select("user", "ts_ms"), "user", "ts_ms", 1_000)


_SESSIONS_SQL = """
WITH o AS (SELECT *, lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq) AS prev
           FROM page_hits WHERE "user" IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 1000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY "user" ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
"""

SESSION_WINDOWS_SQL = _SESSIONS_SQL + """
SELECT "user", min(ts_ms) AS session_start, max(ts_ms) + 1000 AS session_end, count(*) AS cnt
FROM s GROUP BY "user", sid
"""


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 1 s-gap sessions: size, bounds, first and last page and distinct pages."""
    hits = _users(spark, tables_dir).select("user", "url", "ts_ms", "seq")
    tagged = W.with_session_start(hits, "user", "ts_ms", "seq", 1_000)
    order = F.struct("ts_ms", "seq")
    return tagged.groupBy("user", "session_start").agg(
        (F.max("ts_ms") + F.lit(1_000)).alias("session_end"),
        F.count(F.lit(1)).alias("cnt"),
        F.min_by("url", order).alias("first_url"),
        F.max_by("url", order).alias("last_url"),
        F.count_distinct("url").alias("n_urls"))


SESSION_SUMMARY_SQL = _SESSIONS_SQL + """
SELECT "user", min(ts_ms) AS session_start, max(ts_ms) + 1000 AS session_end, count(*) AS cnt,
       first(url ORDER BY ts_ms, seq) AS first_url, last(url ORDER BY ts_ms, seq) AS last_url,
       count(DISTINCT url) AS n_urls
FROM s GROUP BY "user", sid
"""


def processing_time_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per user in 10 s windows sliding every 1 s by arrival time (ingest_ts)."""
    hits = _users(spark, tables_dir).select("user", epoch_millis("ingest_ts").alias("arrival_ms"))
    counts = W.windowed_count(hits, ["user"], "arrival_ms", 10_000, 1_000)
    return counts.select("user", "window_start", "window_end", "cnt")


PROCESSING_TIME_WINDOWS_SQL = """
WITH a AS (SELECT "user", epoch_ms(ingest_ts) AS ts_ms FROM page_hits WHERE "user" IS NOT NULL),
k AS (SELECT *, unnest(generate_series(CAST(floor((ts_ms - 10000) / 1000) AS BIGINT) + 1,
                                       CAST(floor(ts_ms / 1000) AS BIGINT))) AS k FROM a)
SELECT "user", k * 1000 AS window_start, k * 1000 + 10000 AS window_end, count(*) AS cnt FROM k GROUP BY 1, 2, 3
"""


def count_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At every second click of a user, a summary of that user's last ten clicks."""
    hits = _users(spark, tables_dir).select("user", "ts_ms", "seq")
    return W.count_windows(hits, "user", "ts_ms", "seq", size=10, slide=2)


COUNT_WINDOWS_SQL = """
WITH n AS (SELECT "user", ts_ms, row_number() OVER (PARTITION BY "user" ORDER BY ts_ms, seq) AS n,
                  min(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms, seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS f
           FROM page_hits WHERE "user" IS NOT NULL)
SELECT "user", n, least(n, 10) AS cnt, f AS first_ts, ts_ms AS last_ts FROM n WHERE n % 2 = 0
"""


def global_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One never-closing window per user: the count of all the user's clicks."""
    return _users(spark, tables_dir).groupBy("user").agg(F.count(F.lit(1)).alias("cnt"))


GLOBAL_WINDOW_SQL = """SELECT "user", count(*) AS cnt FROM page_hits WHERE "user" IS NOT NULL GROUP BY 1"""

