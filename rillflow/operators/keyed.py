"""Per-key running state: running counts, first values, inactivity resets, timers.

Every operator orders a key's rows by event time and a unique tie-breaker, so results do not depend
on arrival order.  Running counts and sums are split into (key, time chunk) pieces: each piece is
numbered in its own task and offset by the totals of the key's earlier chunks, which come from a
small pre-aggregated table.  A key holding a large share of all rows is therefore spread over as
many tasks as it has chunks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.columns import floor_div, floor_start

# Width of the time chunks a key's history is cut into.  At 100 TB a key with a third of all rows over
# two weeks puts about 1.6 GB into a 60 s chunk, a size one task sorts comfortably.
DEFAULT_CHUNK_MS = 60_000


def with_unique_order(df: DataFrame, tie_col: str, out: str = "_order_tie") -> DataFrame:
    """Add ``out`` = (``tie_col``, row id): a tie-breaker that also separates exact repeats.

    Operators that combine several ordered passes over a key need every pass to order two identical
    rows the same way.  The row id is taken once from the input (which must be deterministic, such
    as a file scan) and then travels with the row.
    """
    return df.withColumn(out, F.struct(F.col(tie_col), F.monotonically_increasing_id().alias("_row")))


def with_running_totals(df: DataFrame, key: str, ts_col: str, tie_col: str,
                        count_col: str = "cnt", sum_of: str | None = None, sum_col: str = "running_sum",
                        chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Add the key's running row count (and optionally running exact sum of ``sum_of``).

    Rows are ordered by (``ts_col``, ``tie_col``); the n-th row gets ``count_col = n``.  Exact
    repeats (equal on both order columns) get consecutive numbers.
    """
    chunked = df.withColumn("_chunk", floor_start(ts_col, chunk_ms))
    aggs = [F.count(F.lit(1)).alias("_c_cnt")]
    if sum_of:
        aggs.append(F.sum(F.col(sum_of).cast("decimal(38,0)")).alias("_c_sum"))
    chunk_stats = chunked.groupBy(key, "_chunk").agg(*aggs)
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_stats.withColumn("_off_cnt", F.coalesce(F.sum("_c_cnt").over(earlier), F.lit(0)))
    if sum_of:
        offsets = offsets.withColumn(
            "_off_sum", F.coalesce(F.sum("_c_sum").over(earlier), F.lit(0).cast("decimal(38,0)")))
    offsets = offsets.drop("_c_cnt", "_c_sum")

    # numbered ahead of the join, which then needs no sort of its own: a task sorts its rows only once
    within = Window.partitionBy(key, "_chunk").orderBy(ts_col, tie_col)
    out = chunked.withColumn("_in_cnt", F.row_number().over(within))
    if sum_of:
        running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn("_in_sum", F.sum(F.col(sum_of).cast("decimal(38,0)")).over(running))
    out = out.join(offsets, [key, "_chunk"]).withColumn(count_col, F.col("_off_cnt") + F.col("_in_cnt"))
    if sum_of:
        out = out.withColumn(sum_col, F.col("_off_sum") + F.col("_in_sum"))
    return out.drop("_chunk", "_off_cnt", "_off_sum", "_in_cnt", "_in_sum")


def with_first_value(df: DataFrame, key: str, value: str, ts_col: str, tie_col: str,
                     out: str = "first_value") -> DataFrame:
    """Add the ``value`` of the key's first row in (``ts_col``, ``tie_col``) order.

    Computed as a per-key ``min_by`` aggregate (pre-aggregated in every task) joined back, so no
    task holds a whole key.
    """
    firsts = df.groupBy(key).agg(
        F.min_by(F.col(value), F.struct(F.col(ts_col), F.col(tie_col))).alias(out))
    return df.join(firsts, key)


def with_run_position(df: DataFrame, key: str, ts_col: str, tie_col: str, reset_gap_ms: int,
                      out: str = "cnt", chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Position of each row in its run, where a run restarts after ``reset_gap_ms`` of inactivity.

    A row starts a run when it is the key's first or its time is at least ``reset_gap_ms`` above
    the previous row's.  The position is the row's running number minus the running number of the
    latest run start, both computed per time chunk (see :func:`with_previous_values`).
    """
    tie = "_order_tie"
    ordered = with_unique_order(df, tie_col, tie)
    prev = with_previous_values(ordered, key, ts_col, tie, [ts_col], 1, chunk_ms, prefix="_p")
    prev_ts = F.col(f"_p1_{ts_col}")
    starts = prev_ts.isNull() | (F.col(ts_col) - prev_ts >= F.lit(reset_gap_ms))
    numbered = with_running_totals(prev.withColumn("_starts", starts), key, ts_col, tie, "_n", chunk_ms=chunk_ms)
    marked = numbered.withColumn("_start_n", F.when(F.col("_starts"), F.col("_n")))
    ran = with_running_max(marked, key, ts_col, tie, "_start_n", "_run_start", chunk_ms)
    return (ran.withColumn(out, (F.col("_n") - F.col("_run_start") + F.lit(1)).cast("bigint"))
               .drop(f"_p1_{ts_col}", "_starts", "_n", "_start_n", "_run_start", tie))


def timer_rows(df: DataFrame, key: str, time_col: str, delay_ms: int, out_time: str = "at") -> DataFrame:
    """Each input row as an 'event' plus one 'timer' per distinct (key, time + delay).

    Timers registered for the same key and time collapse into one firing, as keyed timers do.
    """
    events = df.select(F.col(key), F.lit("event").alias("kind"), F.col(time_col).alias(out_time))
    timers = (df.select(F.col(key), (F.col(time_col) + F.lit(delay_ms)).alias(out_time)).distinct()
                .select(key, F.lit("timer").alias("kind"), out_time))
    return events.unionByName(timers)


def every_nth_mean(df: DataFrame, key: str, ts_col: str, tie_col: str, n: int,
                   chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """At every ``n``-th row of a key, the floored mean of all the key's times so far.

    Returns key, k (row number) and avg_ts; the running sum is exact (decimal).
    """
    totals = with_running_totals(df.select(key, ts_col, tie_col), key, ts_col, tie_col,
                                 count_col="k", sum_of=ts_col, sum_col="_sum", chunk_ms=chunk_ms)
    return (totals.where(F.col("k") % F.lit(n) == 0)
                  .select(key, "k", floor_div(F.col("_sum"), F.col("k")).alias("avg_ts")))


def with_previous_values(df: DataFrame, key: str, ts_col: str, tie_col: str, cols: list[str], k: int,
                         chunk_ms: int = DEFAULT_CHUNK_MS, prefix: str = "prev") -> DataFrame:
    """Add ``{prefix}{i}_{col}`` for i in 1..k: ``col`` of the key's i-th previous row in (ts, tie) order.

    Rows are handled in (key, time chunk) pieces.  Each piece looks back inside itself with ``lag``;
    for its first rows it takes the values from the last ``k`` rows of the key's earlier pieces,
    which come from a small table holding at most ``k`` rows per piece.  A key with a large share of
    all rows is therefore spread over its time chunks instead of one task.
    """
    fields = [ts_col, tie_col, *[c for c in cols if c not in (ts_col, tie_col)]]
    chunked = df.withColumn("_chunk", floor_start(ts_col, chunk_ms))
    item = F.struct(*[F.col(c) for c in fields])
    newest_first = Window.partitionBy(key, "_chunk").orderBy(F.col(ts_col).desc(), F.col(tie_col).desc())
    tails = (chunked.select(key, "_chunk", item.alias("_item"), F.row_number().over(newest_first).alias("_rd"))
                    .where(F.col("_rd") <= k)
                    .groupBy(key, "_chunk").agg(F.collect_list("_item").alias("_tail")))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(-k, -1)
    history = F.sort_array(F.flatten(F.collect_list("_tail").over(earlier)))
    before = (tails.withColumn("_hist", history)
                   .select(key, "_chunk",
                           F.slice("_hist", F.greatest(F.size("_hist") - F.lit(k) + 1, F.lit(1)), k).alias("_before")))
    oldest_first = Window.partitionBy(key, "_chunk").orderBy(ts_col, tie_col)
    out = chunked.join(before, [key, "_chunk"], "left").withColumn("_pos", F.row_number().over(oldest_first))
    for i in range(1, k + 1):
        # index (1-based) into the earlier rows when the i-th previous row lies before this chunk
        idx = F.size("_before") - (F.lit(i) - F.col("_pos"))
        for c in cols:
            from_earlier = F.when(idx >= 1, F.element_at(F.col("_before"), idx)[c])
            out = out.withColumn(f"{prefix}{i}_{c}",
                                 F.when(F.col("_pos") > i, F.lag(c, i).over(oldest_first)).otherwise(from_earlier))
    return out.drop("_chunk", "_before", "_pos")


def with_running_max(df: DataFrame, key: str, ts_col: str, tie_col: str, value: str, out: str,
                     chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Add ``out``: the running maximum of ``value`` over the key's rows so far in (ts, tie) order.

    Computed per (key, time chunk) and carried over from the maxima of the key's earlier chunks.
    """
    chunked = df.withColumn("_chunk", floor_start(ts_col, chunk_ms))
    within = Window.partitionBy(key, "_chunk").orderBy(ts_col, tie_col).rowsBetween(Window.unboundedPreceding, 0)
    maxima = chunked.groupBy(key, "_chunk").agg(F.max(value).alias("_cmax"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.withColumn("_carry", F.max("_cmax").over(earlier)).drop("_cmax")
    return (chunked.join(carry, [key, "_chunk"])
                   .withColumn(out, F.greatest(F.max(value).over(within), F.col("_carry")))
                   .drop("_chunk", "_carry"))
