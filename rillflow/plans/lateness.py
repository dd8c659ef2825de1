"""Watermarks and late clicks, replayed from the click log in arrival (ingest_ts) order.

For each click, ``m`` is the largest event time among clicks that arrived strictly earlier, minus
the watermark delay; a window is open at that click while its end is above ``m``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import lateness as L
from rillflow.operators import windows as W
from rillflow.session import run_folder
from rillflow.sources.tables import read_table

_SLIDE_SIZE_MS, _SLIDE_MS, _LATENESS_MS = 10_000, 2_000, 60_000


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_hits")


def watermark_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click with the watermark in force when it arrived and how far behind it was."""
    hits = L.with_arrival_watermark(_hits(spark, tables_dir).select("seq", "ts_ms", "ingest_ts"),
                                    "ts_ms", "ingest_ts", delay_ms=0)
    behind = F.coalesce(F.greatest(F.col("watermark_ms") - F.col("ts_ms"), F.lit(0)), F.lit(0))
    return hits.select("seq", "ts_ms", "watermark_ms", behind.alias("behind_ms"))


_WATERMARK_SQL = """
WITH a AS (SELECT epoch_us(ingest_ts) AS arr, max(ts_ms) AS amax FROM page_hits GROUP BY 1),
p AS (SELECT arr, max(amax) OVER (ORDER BY arr ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pmax FROM a),
h AS (SELECT page_hits.*, p.pmax - {delay} AS m FROM page_hits JOIN p ON epoch_us(page_hits.ingest_ts) = p.arr)
"""

WATERMARK_AUDIT_SQL = _WATERMARK_SQL.format(delay=0) + """
SELECT seq, ts_ms, m AS watermark_ms, coalesce(greatest(m - ts_ms, 0), 0) AS behind_ms FROM h
"""


def _counted(spark: SparkSession, tables_dir: str, delay_ms: int) -> DataFrame:
    # the watermark advances with every arrival, so it is computed before any row is set aside
    hits = _hits(spark, tables_dir).select("user", "ts_ms", "ingest_ts")
    marked = L.with_arrival_watermark(hits, "ts_ms", "ingest_ts", delay_ms).where(F.col("user").isNotNull())
    framed = W.with_tumbling(marked, "ts_ms", 10_000)
    return framed.where(F.col("watermark_ms").isNull() | (F.col("window_end") > F.col("watermark_ms")))


def watermark_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per 10 s window, counting only clicks not behind an ascending-time watermark."""
    counted = _counted(spark, tables_dir, delay_ms=0).select("window_start", "window_end", "user").distinct()
    return counted.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("uv"))


WATERMARK_ASCENDING_SQL = _WATERMARK_SQL.format(delay=0) + """
SELECT ts_ms - ts_ms % 10000 AS window_start, ts_ms - ts_ms % 10000 + 10000 AS window_end, count(DISTINCT "user") AS uv
FROM h WHERE "user" IS NOT NULL AND (m IS NULL OR ts_ms - ts_ms % 10000 + 10000 > m) GROUP BY 1, 2
"""


def watermark_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per user and 10 s window under a watermark that tolerates 5 s of disorder."""
    counted = _counted(spark, tables_dir, delay_ms=5_000)
    return counted.groupBy("user", "window_start", "window_end").agg(F.count(F.lit(1)).alias("cnt"))


WATERMARK_BOUNDED_SQL = _WATERMARK_SQL.format(delay=5000) + """
SELECT "user", ts_ms - ts_ms % 10000 AS window_start, ts_ms - ts_ms % 10000 + 10000 AS window_end, count(*) AS cnt
FROM h WHERE "user" IS NOT NULL AND (m IS NULL OR ts_ms - ts_ms % 10000 + 10000 > m) GROUP BY 1, 2, 3
"""


def _url_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    marked = L.with_arrival_watermark(_hits(spark, tables_dir), "ts_ms", "ingest_ts", delay_ms=5_000)
    return marked.where(F.col("url").isNotNull())


def allowed_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding 10 s / 2 s views per URL under a 5 s watermark; windows take late rows for 1 more minute."""
    return _window_counts(_url_clicks(spark, tables_dir))


ALLOWED_LATENESS_SQL = _WATERMARK_SQL.format(delay=5000) + """,
k AS (SELECT url, ts_ms, m, unnest(generate_series(CAST(floor((ts_ms - 10000) / 2000) AS BIGINT) + 1,
                                                   CAST(floor(ts_ms / 2000) AS BIGINT))) AS k
      FROM h WHERE url IS NOT NULL),
c AS (SELECT url, k * 2000 AS window_start, k * 2000 + 10000 AS window_end,
             CASE WHEN m IS NULL OR k * 2000 + 10000 > m THEN 'on' WHEN k * 2000 + 70000 > m THEN 'late'
                  ELSE 'drop' END AS cls FROM k)
SELECT url, window_start, window_end, count(*) AS cnt, count(*) FILTER (WHERE cls = 'late') AS late_cnt
FROM c WHERE cls <> 'drop' GROUP BY 1, 2, 3
"""


def _late_rows(clicks: DataFrame) -> DataFrame:
    late = clicks.where(L.dropped_everywhere("ts_ms", "watermark_ms", _SLIDE_SIZE_MS, _SLIDE_MS, _LATENESS_MS))
    return late.select("seq", "user", "url", "ts_ms", "watermark_ms")


def _window_counts(clicks: DataFrame) -> DataFrame:
    framed = W.with_sliding(clicks.select("url", "ts_ms", "watermark_ms"), "ts_ms", _SLIDE_SIZE_MS, _SLIDE_MS)
    classed = framed.withColumn("_class", L.classify_window("window_end", "watermark_ms", _LATENESS_MS))
    kept = classed.where(F.col("_class") != "dropped")
    return kept.groupBy("url", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count(F.when(F.col("_class") == "late", F.lit(1))).alias("late_cnt"))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks too late for every sliding window they belong to (5 s watermark, 1 min lateness).

    The job writes the window counts and, beside them, the diverted clicks as a late-data table
    (both from one classification of the clicks), and returns the late-data table.
    """
    clicks = _url_clicks(spark, tables_dir).persist()
    try:
        out = run_folder(spark, "late_events")
        _window_counts(clicks).write.parquet(os.path.join(out, "counts"))
        _late_rows(clicks).write.parquet(os.path.join(out, "late"))
    finally:
        clicks.unpersist()
    return spark.read.parquet(os.path.join(out, "late"))


LATE_EVENTS_SQL = _WATERMARK_SQL.format(delay=5000) + """
SELECT seq, "user", url, ts_ms, m AS watermark_ms FROM h
WHERE url IS NOT NULL AND m IS NOT NULL AND ts_ms - ts_ms % 2000 + 10000 + 60000 <= m
"""
