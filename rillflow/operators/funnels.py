"""Ordered stages that users pass within a period, each at or after the one before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def funnel_counts(stages: dict[str, DataFrame], key: str, period: str, ts_col: str) -> DataFrame:
    """``period`` and, under the name of each stage, the number of distinct keys that reached it through all earlier ones.

    Every stage holds its events in the columns ``key``, ``period`` and ``ts_col``.  Reaching a stage as early
    as possible leaves most of the period for the next, so only the earliest time of each key goes on
    from stage to stage.  Times are minima, which every task computes ahead of the shuffle.  Periods
    without an event of the first stage have no row.  Repeated events change nothing.
    """
    reached, counts = None, []
    for name, events in stages.items():
        events = events.select(key, period, ts_col)
        if reached is not None:
            events = events.join(reached, [key, period]).where(F.col(ts_col) >= F.col("_reached"))
        reached = events.groupBy(key, period).agg(F.min(ts_col).alias("_reached"))
        counts.append(reached.groupBy(period).agg(F.count("*").alias(name)))
    joined = reduce(lambda a, b: a.join(b, period, "left"), counts)
    return joined.select(period, *(F.coalesce(name, F.lit(0)).alias(name) for name in stages))
