"""Top-N reports: most viewed pages per sliding window, most active users overall and per hour,
and approximate counterparts for windows too large to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.columns import floor_start, url_path
from rillflow.operators import ranking, sketches
from rillflow.operators import windows as W
from rillflow.sources.tables import read_table

_HOUR_MS = 3_600_000


def _paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = read_table(spark, tables_dir, "page_hits").where(F.col("url").isNotNull())
    return hits.select(url_path("url").alias("path"), "ts_ms")


def top_pages_per_window(clicks: DataFrame, size_ms: int, slide_ms: int, n: int) -> DataFrame:
    """Top ``n`` paths by views per sliding window: counts per (window, path), ranked per window."""
    counts = W.windowed_count(clicks, ["path"], "ts_ms", size_ms, slide_ms)
    ranked = ranking.top_n_per_group(counts, ["window_start"], [F.col("cnt").desc(), F.col("path").asc()], n)
    return ranked.select("window_start", "window_end", "path", "cnt", F.col("rank").cast("int"))


def sliding_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top two page paths by views in 10 s windows sliding every 5 s."""
    return top_pages_per_window(_paths(spark, tables_dir), 10_000, 5_000, 2)


def all_window_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top two page paths per 10 s window every 5 s, as one unkeyed window over all clicks.

    An unkeyed window would put every click in one task; the result is the same when counts are
    first taken per (window, path) and the window's ranking is applied to those counts, which is
    what :func:`top_pages_per_window` does.
    """
    return top_pages_per_window(_paths(spark, tables_dir), 10_000, 5_000, 2)


_TOP_PAGES_SQL = """
WITH p AS (SELECT split_part(url, '?', 1) AS path, ts_ms FROM page_hits WHERE url IS NOT NULL),
k AS (SELECT path, unnest(generate_series(CAST(floor((ts_ms - 10000) / 5000) AS BIGINT) + 1,
                                          CAST(floor(ts_ms / 5000) AS BIGINT))) AS k FROM p),
c AS (SELECT k * 5000 AS window_start, k * 5000 + 10000 AS window_end, path, count(*) AS cnt FROM k GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, path) AS INTEGER) AS rank FROM c)
SELECT window_start, window_end, path, cnt, rank FROM r WHERE rank <= 2
"""
SLIDING_TOP_PAGES_SQL = _TOP_PAGES_SQL
ALL_WINDOW_TOP_PAGES_SQL = _TOP_PAGES_SQL


def _active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_hits").where(F.col("user").isNotNull())


def global_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two users with the most clicks carrying a URL: uid, cnt, row_num."""
    counts = _active_users(spark, tables_dir).groupBy(F.col("user").alias("uid")).agg(F.count("url").alias("cnt"))
    top = ranking.top_n(counts, [F.col("cnt").desc(), F.col("uid").asc()], 2, rank_col="row_num")
    return top.select("uid", "cnt", F.col("row_num").cast("int"))


GLOBAL_TOP_USERS_SQL = """
WITH c AS (SELECT "user" AS uid, count(url) AS cnt FROM page_hits WHERE "user" IS NOT NULL GROUP BY 1)
SELECT uid, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, uid) AS INTEGER) AS row_num
FROM c ORDER BY cnt DESC, uid LIMIT 2
"""


def hourly_top_users_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two most active users of every hour, written in SQL with ROW_NUMBER over hourly windows."""
    _active_users(spark, tables_dir).createOrReplaceTempView("rillflow_clicks")
    return spark.sql("""
        WITH counts AS (
          SELECT unix_millis(w.start) AS window_start, unix_millis(w.end) AS window_end,
                 user AS uid, count(url) AS cnt
          FROM (SELECT user, url, window(timestamp_millis(ts_ms), '1 hour') AS w FROM rillflow_clicks)
          GROUP BY w, user),
        ranked AS (
          SELECT *, row_number() OVER (PARTITION BY window_start, window_end ORDER BY cnt DESC, uid) AS rank
          FROM counts)
        SELECT window_start, window_end, uid, cnt, rank FROM ranked WHERE rank <= 2""")


HOURLY_TOP_USERS_SQL_SQL = """
WITH c AS (SELECT ts_ms - (ts_ms % 3600000) AS window_start, ts_ms - (ts_ms % 3600000) + 3600000 AS window_end,
                  "user" AS uid, count(url) AS cnt FROM page_hits WHERE "user" IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, uid) AS INTEGER) AS rank FROM c)
SELECT window_start, window_end, uid, cnt, rank FROM r WHERE rank <= 2
"""


def table_aggregate_top2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to two (window_end, uid, cnt, rank) rows per hour of second-truncated event time."""
    hits = _active_users(spark, tables_dir)
    seconds = hits.select("user", "url", (floor_start("ts_ms", 1_000)).alias("et_ms"))
    counts = (W.with_tumbling(seconds, "et_ms", _HOUR_MS)
              .groupBy("window_end", F.col("user").alias("uid")).agg(F.count("url").alias("cnt")))
    top = ranking.top_n_table_aggregate(counts, "window_end", "uid", "cnt", 2)
    return top.select("window_end", "uid", "cnt", F.col("rank").cast("int"))


TABLE_AGGREGATE_TOP2_SQL = """
WITH c AS (SELECT (ts_ms - ts_ms % 1000) - ((ts_ms - ts_ms % 1000) % 3600000) + 3600000 AS window_end,
                  "user" AS uid, count(url) AS cnt FROM page_hits WHERE "user" IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, uid) AS INTEGER) AS rank FROM c)
SELECT window_end, uid, cnt, rank FROM r WHERE rank <= 2
"""


def approx_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per one-hour window (HyperLogLog++, 1% relative standard error)."""
    hits = _active_users(spark, tables_dir).select("user", floor_start("ts_ms", _HOUR_MS).alias("window_start"))
    return sketches.approx_distinct(hits, ["window_start"], "user", rsd=0.01)


def approx_top_pages(spark: SparkSession, tables_dir: str, n: int = 10, counters: int = 100) -> DataFrame:
    """Estimated ten most viewed paths per hour from mergeable frequent-item summaries.

    With ``counters`` = 100 every estimate is within N/101 of the true count (N = the window's
    clicks), and every path with more than N/10 views is among the ten returned.
    """
    paths = _paths(spark, tables_dir).select("path", floor_start("ts_ms", _HOUR_MS).alias("window_start"))
    summary = sketches.frequent_items(paths, "window_start", "path", k=counters)
    top = ranking.top_n_per_group(summary, ["window_start"], [F.col("cnt_est").desc(), F.col("path").asc()], n)
    return top.select("window_start", "path", "cnt_est")
