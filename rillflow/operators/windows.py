"""Time, session and count windows over epoch-millisecond event times.

Time windows are half-open ``[start, end)`` and aligned to epoch 0.  Batch inputs get window bounds
by integer arithmetic on ``ts_ms`` (no timestamp conversion); streaming inputs use Spark's
``window`` on an event-time column so that the watermark can close windows and free state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.columns import floor_div_by, floor_start, millis_timestamp
from rillflow.operators import keyed


def with_tumbling(df: DataFrame, ts_col: str, size_ms: int,
                  start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Add the bounds of the tumbling window of ``size_ms`` that holds each row."""
    return (df.withColumn(start, floor_start(ts_col, size_ms))
              .withColumn(end, F.col(start) + F.lit(size_ms)))


def with_sliding(df: DataFrame, ts_col: str, size_ms: int, slide_ms: int,
                 start: str = "window_start", end: str = "window_end") -> DataFrame:
    """One row per (row, sliding window holding it): windows of ``size_ms`` starting every ``slide_ms``.

    The windows holding ``t`` start at ``k * slide`` for ``k`` from ``floor((t - size) / slide) + 1``
    to ``floor(t / slide)``, so each row yields about ``size / slide`` rows.
    """
    t = F.col(ts_col)
    first_k = floor_div_by(t - F.lit(size_ms), slide_ms) + F.lit(1)
    last_k = floor_div_by(t, slide_ms)
    return (df.withColumn("_k", F.explode(F.sequence(first_k, last_k)))
              .withColumn(start, F.col("_k") * F.lit(slide_ms))
              .withColumn(end, F.col(start) + F.lit(size_ms))
              .drop("_k"))


def stream_window(ts_col: str, size_ms: int, slide_ms: int | None = None) -> Column:
    """Spark's event-time window over ``ts_col`` (epoch ms), for watermarked streaming aggregates."""
    event_time = millis_timestamp(ts_col)
    if slide_ms:
        return F.window(event_time, f"{size_ms} milliseconds", f"{slide_ms} milliseconds")
    return F.window(event_time, f"{size_ms} milliseconds")


def window_bounds_ms(window_col: str = "window") -> list[Column]:
    """``window_start`` and ``window_end`` in epoch ms from a Spark window struct."""
    return [F.unix_millis(F.col(f"{window_col}.start")).alias("window_start"),
            F.unix_millis(F.col(f"{window_col}.end")).alias("window_end")]


def windowed_count(df: DataFrame, keys: list[str], ts_col: str, size_ms: int,
                   slide_ms: int | None = None, count_col: str = "cnt",
                   value: Column | None = None) -> DataFrame:
    """Count rows (or non-null ``value``) per key and time window; works on batch and stream.

    Counting is a partial aggregate, so each task pre-aggregates before the shuffle and a hot key
    costs one row per task and window, not one row per click.
    """
    agg = (F.count(value) if value is not None else F.count(F.lit(1))).alias(count_col)
    if df.isStreaming:
        grouped = df.groupBy(stream_window(ts_col, size_ms, slide_ms).alias("window"), *keys).agg(agg)
        return grouped.select(*keys, *window_bounds_ms(), count_col)
    if slide_ms and slide_ms != size_ms:
        framed = with_sliding(df, ts_col, size_ms, slide_ms)
    else:
        framed = with_tumbling(df, ts_col, size_ms)
    return framed.groupBy(*keys, "window_start", "window_end").agg(agg)


def session_counts(df: DataFrame, key: str, ts_col: str, gap_ms: int) -> DataFrame:
    """Per-key sessions closed by ``gap_ms`` of inactivity: session bounds and row counts.

    Rows at most ``gap_ms`` apart share a session; a session ends ``gap_ms`` after its last row.
    Uses Spark's native session windows, which merge sessions per key during the aggregation.
    """
    sw = F.session_window(millis_timestamp(ts_col), f"{gap_ms} milliseconds")
    return (df.groupBy(F.col(key), sw.alias("session"))
              .agg(F.count(F.lit(1)).alias("cnt"))
              .select(key,
                      F.unix_millis(F.col("session.start")).alias("session_start"),
                      F.unix_millis(F.col("session.end")).alias("session_end"),
                      "cnt"))


def with_session_start(df: DataFrame, key: str, ts_col: str, tie_col: str, gap_ms: int,
                       out: str = "session_start", chunk_ms: int = keyed.DEFAULT_CHUNK_MS) -> DataFrame:
    """Tag each row with the start of its per-key gap session (rows ordered by ``ts_col``, ``tie_col``).

    A row opens a session when it is the key's first or follows the previous row by more than
    ``gap_ms``.  Sessions are found per (key, time chunk), so a very active key does not sit in one task
    and rows are shuffled once.  A chunk's first session may go on one of earlier chunks; its start then
    comes from a table with a row per chunk.  Rows without a key or time belong to no session.
    """
    chunked = (df.where(F.col(key).isNotNull() & F.col(ts_col).isNotNull())
                 .withColumn("_chunk", floor_start(ts_col, chunk_ms)))

    def with_start_in_chunk(rows: DataFrame, *order: str) -> DataFrame:
        within = Window.partitionBy(key, "_chunk").orderBy(*order)
        previous = F.lag(ts_col).over(within)
        opens = F.when(previous.isNull() | (F.col(ts_col) - previous > F.lit(gap_ms)), F.col(ts_col))
        so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.withColumn("_opens", opens).withColumn(out, F.max("_opens").over(so_far)).drop("_opens")

    chunks = with_start_in_chunk(chunked.select(key, "_chunk", ts_col), ts_col).groupBy(key, "_chunk").agg(
        F.min(ts_col).alias("_first"), F.max(ts_col).alias("_last"), F.max(out).alias("_latest"))
    in_order = Window.partitionBy(key).orderBy("_chunk")
    goes_on = F.coalesce(F.col("_first") - F.lag("_last").over(in_order) <= F.lit(gap_ms), F.lit(False))
    chunks = chunks.withColumn("_goes_on", goes_on)
    opened = F.when(~F.col("_goes_on") | (F.col("_latest") > F.col("_first")), F.col("_latest"))
    before = F.max(opened).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    carried = chunks.withColumn("_before", before).where("_goes_on").select(key, "_chunk", "_first", "_before")

    tagged = with_start_in_chunk(chunked, ts_col, tie_col).join(carried, [key, "_chunk"], "left")
    start = F.when(F.col(out) == F.col("_first"), F.col("_before")).otherwise(F.col(out))
    return tagged.withColumn(out, start).drop("_chunk", "_first", "_before")


def count_windows(df: DataFrame, key: str, ts_col: str, tie_col: str,
                  size: int, slide: int, chunk_ms: int = keyed.DEFAULT_CHUNK_MS) -> DataFrame:
    """At every ``slide``-th row of a key, summarise the key's last ``size`` rows.

    Returns key, n (row number), cnt (rows covered), first_ts and last_ts.  Row numbers and the
    look-back over the previous ``size - 1`` rows are computed per (key, time chunk).
    """
    tie = "_order_tie"
    base = keyed.with_unique_order(df.select(key, ts_col, tie_col), tie_col, tie)
    prev = keyed.with_previous_values(base, key, ts_col, tie, [ts_col], size - 1, chunk_ms, prefix="_p")
    numbered = keyed.with_running_totals(prev, key, ts_col, tie, "n", chunk_ms=chunk_ms)
    earliest = F.coalesce(*[F.col(f"_p{i}_{ts_col}") for i in range(size - 1, 0, -1)], F.col(ts_col))
    return (numbered.where(F.col("n") % F.lit(slide) == 0)
                    .select(key, "n", F.least(F.col("n"), F.lit(size)).cast("bigint").alias("cnt"),
                            earliest.alias("first_ts"), F.col(ts_col).alias("last_ts")))
