"""Two-input joins over event times: window joins, interval joins, co-groups, reconciliation,
history joins and rule matching.

Time-bounded joins put a time bucket into the equi-join key, so a key with many rows on both sides
only pairs rows whose times are near each other instead of all pairs of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.columns import floor_div_by, floor_start

# Largest side, in rows, that may be broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it small; otherwise leave the join to a shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                size_ms: int) -> DataFrame:
    """Pairs of rows with equal ``key`` whose times fall in the same tumbling window of ``size_ms``.

    Both sides must name their columns apart except ``key``; the result has ``window_start``.
    """
    lw = left.withColumn("window_start", floor_start(left_ts, size_ms))
    rw = right.withColumn("window_start", floor_start(right_ts, size_ms))
    return lw.join(rw, [key, "window_start"])


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, lower_ms: int, upper_ms: int) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower_ms <= right_ts <= left_ts + upper_ms``.

    The right side is cut into time buckets as wide as the interval and each left row is copied into
    the (at most two) buckets its interval touches, so the join key is (key, bucket).  Column names
    of the two sides must differ.
    """
    width = upper_ms - lower_ms + 1
    rb = right.withColumn("_bucket", floor_div_by(right_ts, width))
    lo = floor_div_by(F.col(left_ts) + F.lit(lower_ms), width)
    hi = floor_div_by(F.col(left_ts) + F.lit(upper_ms), width)
    lb = left.withColumn("_bucket", F.explode(F.sequence(lo, hi)))  # one or two buckets per row
    cond = ((lb[left_key] == rb[right_key]) & (lb["_bucket"] == rb["_bucket"])
            & rb[right_ts].between(lb[left_ts] + F.lit(lower_ms), lb[left_ts] + F.lit(upper_ms)))
    return lb.join(rb, cond).drop(lb["_bucket"]).drop(rb["_bucket"])


def window_cogroup(left: DataFrame, right: DataFrame, key: str, ts_col: str, size_ms: int,
                   left_value: str, left_order: list[str], right_value: str, right_order: list[str],
                   left_name: str = "left", right_name: str = "right") -> DataFrame:
    """Per key and tumbling window, the list of each side's values in time order; either may be empty.

    Both inputs need ``key`` and ``ts_col``.  The two sides are unioned into one input, each row
    carrying its side's sort struct, and grouped once, so there is a single shuffle.
    """
    def item(df, value, order):
        return F.struct(*[F.col(c) for c in order], F.col(value).alias("v"))

    left_item, right_item = item(left, left_value, left_order), item(right, right_value, right_order)
    left_type = left.select(left_item).schema[0].dataType
    right_type = right.select(right_item).schema[0].dataType
    window_start = floor_start(ts_col, size_ms).alias("window_start")
    both = (left.select(F.col(key), window_start, left_item.alias("_l"), F.lit(None).cast(right_type).alias("_r"))
                .unionByName(right.select(F.col(key), window_start, F.lit(None).cast(left_type).alias("_l"),
                                          right_item.alias("_r"))))
    grouped = both.groupBy(key, "window_start").agg(
        F.sort_array(F.collect_list("_l")).alias("_l"), F.sort_array(F.collect_list("_r")).alias("_r"))
    return grouped.select(key, "window_start",
                          F.transform("_l", lambda s: s["v"]).alias(left_name),
                          F.transform("_r", lambda s: s["v"]).alias(right_name))


def reconcile(app: DataFrame, provider: DataFrame, key: str, app_ts: str, provider_ts: str,
              tolerance_ms: int) -> DataFrame:
    """Full outer join of two feeds on ``key`` with ``|app_ts - provider_ts| <= tolerance_ms``.

    Rows of either side with no partner survive with nulls on the other side.  Columns of the two
    sides must be named apart except ``key``, which is coalesced.
    """
    a = app.withColumnRenamed(key, "_a_key")
    p = provider.withColumnRenamed(key, "_p_key")
    cond = ((a["_a_key"] == p["_p_key"])
            & (F.abs(a[app_ts] - p[provider_ts]) <= F.lit(tolerance_ms)))
    joined = a.join(p, cond, "full_outer")
    return joined.withColumn(key, F.coalesce("_a_key", "_p_key")).drop("_a_key", "_p_key")


def rule_in_force(rules: DataFrame, valid_from: str, tie_col: str) -> DataFrame:
    """Give each versioned rule the end of its validity: the start of the next rule, or never.

    A later rule replaces the earlier one; ties in ``valid_from`` go to the larger ``tie_col``.
    """
    w = Window.orderBy(F.col(valid_from), F.col(tie_col))
    return rules.withColumn("valid_to", F.lead(valid_from).over(w))


def match_action_pairs(pairs: DataFrame, rules: DataFrame, prev_action: str, cur_action: str,
                       at: Column) -> DataFrame:
    """Keep pairs whose (prev, cur) actions equal the rule in force at time ``at``.

    ``rules`` needs action1, action2, valid_from and valid_to (see :func:`rule_in_force`).  The
    join is an equi-join on the two actions plus a validity range test; the rule side is broadcast
    only when a count proves it small.
    """
    r = broadcast_if_small(rules)
    cond = ((pairs[prev_action] == r["action1"]) & (pairs[cur_action] == r["action2"])
            & (r["valid_from"] <= at) & (r["valid_to"].isNull() | (at < r["valid_to"])))
    return pairs.join(r, cond)
