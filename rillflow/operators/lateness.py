"""Watermarks and late data for tables replayed in arrival order.

A stream's watermark at a row is the largest event time among rows that arrived strictly earlier,
less a delay.  A running maximum over the whole table in arrival order would run in one task, so
the maximum is built in levels whose sizes are bounded by the length of time the data covers, not
by its volume:

1. one row per distinct arrival instant (microseconds) with the largest event time of that instant;
2. an exclusive running maximum over the instants of each arrival minute (at most one row per
   microsecond);
3. the same over the minutes of each arrival hour (at most 60 rows per partition);
4. the same over hours (one row per hour of the data's span).

Each row then picks up the maximum of the three prefixes through an equi-join on its arrival
instant.  A hot instant shared by many rows costs one row in the instant table, and adaptive
execution splits the skewed side of that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.columns import floor_div_by

_MICROS_PER_MINUTE = 60_000_000
_MINUTES_PER_HOUR = 60


def _exclusive_running_max(df: DataFrame, part: str | None, order: str, value: str, out: str) -> DataFrame:
    w = Window.orderBy(order) if part is None else Window.partitionBy(part).orderBy(order)
    return df.withColumn(out, F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1)))


def with_arrival_watermark(df: DataFrame, event_ms: str, arrival_ts: str, delay_ms: int = 0,
                           out: str = "watermark_ms") -> DataFrame:
    """Add ``out``: max ``event_ms`` over rows with a strictly earlier ``arrival_ts``, minus ``delay_ms``.

    Null for rows with no earlier arrival (and for rows without an arrival time, which also take no
    part in anyone else's maximum).  Rows sharing an arrival instant see the same value.
    """
    arrivals = df.select(F.unix_micros(F.col(arrival_ts)).alias("_arr"), F.col(event_ms).alias("_ev")).where("_arr IS NOT NULL")
    minute = floor_div_by("_arr", _MICROS_PER_MINUTE)
    instants = arrivals.groupBy("_arr").agg(F.max("_ev").alias("_amax")).withColumn("_min", minute)
    instants = _exclusive_running_max(instants, "_min", "_arr", "_amax", "_p_instant")

    # straight from the rows: going through the instants would shuffle them once more
    minutes = (arrivals.groupBy(minute.alias("_min")).agg(F.max("_ev").alias("_mmax"))
                       .withColumn("_hour", floor_div_by("_min", _MINUTES_PER_HOUR)))
    hours = minutes.groupBy("_hour").agg(F.max("_mmax").alias("_hmax"))
    minutes = _exclusive_running_max(minutes, "_hour", "_min", "_mmax", "_p_minute")
    # one row per hour of arrival time: a few thousand rows for a year of data
    hours = _exclusive_running_max(hours, None, "_hour", "_hmax", "_p_hour").select("_hour", "_p_hour")

    minute_prefix = minutes.join(hours, "_hour").select("_min", F.greatest("_p_minute", "_p_hour").alias("_p_min"))
    instant_prefix = (instants.join(minute_prefix, "_min")
                              .select("_arr", F.greatest("_p_instant", "_p_min").alias("_prefix")))
    joined = (df.withColumn("_arr", F.unix_micros(F.col(arrival_ts)))
                .join(instant_prefix, "_arr", "left"))
    return joined.withColumn(out, F.col("_prefix") - F.lit(delay_ms)).drop("_arr", "_prefix")


def classify_window(window_end: str, watermark: str, lateness_ms: int) -> F.Column:
    """'on_time' when the window is still open at the watermark, 'late' when it accepts corrections,
    else 'dropped'.  A null watermark means nothing was seen before, so the row is on time."""
    wm = F.col(watermark)
    end = F.col(window_end)
    return (F.when(wm.isNull() | (end > wm), F.lit("on_time"))
             .when(end + F.lit(lateness_ms) > wm, F.lit("late"))
             .otherwise(F.lit("dropped")))


def dropped_everywhere(ts_ms: str, watermark: str, size_ms: int, slide_ms: int, lateness_ms: int) -> F.Column:
    """True when every sliding window holding the row is past its allowed lateness.

    The last window holding ``t`` ends at ``floor(t / slide) * slide + size``; if even that one is
    closed, all earlier ones are too.
    """
    t = F.col(ts_ms)
    last_end = t - F.pmod(t, F.lit(slide_ms)) + F.lit(size_ms)
    wm = F.col(watermark)
    return wm.isNotNull() & (last_end + F.lit(lateness_ms) <= wm)
