"""The changelog of an updating result: the running top two users, as the click log arrives.

After every hour of arrivals (``ingest_ts``) the top two users by clicks-with-URL so far form a
snapshot; consecutive snapshots are compared per rank and the differences are emitted as change
rows: '+I' when a rank is first filled, '-U' and '+U' (old row, new row) when its user or count
changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.functions.columns import epoch_millis, floor_start
from rillflow.operators import ranking
from rillflow.session import ship_package
from rillflow.sources.tables import read_table

_HOUR_MS = 3_600_000


def running_top_snapshots(clicks: DataFrame, n: int = 2, period_ms: int = _HOUR_MS) -> DataFrame:
    """Top ``n`` users by running count at the end of every arrival period holding a click.

    Counts only grow, so a user in the top ``n`` at period P was among the top ``n`` of the users
    active in its own latest period.  Those candidates (at most ``n`` per period, a table bounded
    by the time span, not by the number of clicks) are folded in period order: each snapshot is
    the top ``n`` of the previous snapshot and the period's candidates.
    """
    ship_package(clicks.sparkSession)
    per_period = (clicks.where(F.col("user").isNotNull())
                        .withColumn("period", floor_start(epoch_millis("ingest_ts"), period_ms))
                        .groupBy("user", "period").agg(F.count("url").alias("n")))
    running = Window.partitionBy("user").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_period.withColumn("cnt", F.sum("n").over(running)).drop("n")
    candidates = ranking.top_n_per_group(totals, ["period"], [F.col("cnt").desc(), F.col("user").asc()], n,
                                         rank_col="_r").select("period", "user", "cnt")
    schema = T.StructType([T.StructField("as_of", T.LongType()), T.StructField("uid", T.StringType()),
                           T.StructField("cnt", T.LongType()), T.StructField("row_num", T.IntegerType())])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[str, int] = {}
        pending_period, rows = None, []
        for pdf in batches:
            for period, user, cnt in zip(pdf["period"].tolist(), pdf["user"].tolist(), pdf["cnt"].tolist()):
                if pending_period is not None and period != pending_period:
                    rows.extend(_snapshot(pending_period, best, n))
                    best = dict(sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))[:n])
                pending_period = period
                best[user] = max(cnt, best.get(user, 0))
        if pending_period is not None:
            rows.extend(_snapshot(pending_period, best, n))
        yield pd.DataFrame(rows, columns=schema.fieldNames())

    # one ordered pass over at most n rows per period
    ordered = candidates.repartition(1).sortWithinPartitions("period", "user")
    return ordered.mapInPandas(fold, schema)


def _snapshot(period: int, best: dict, n: int) -> list[tuple]:
    top = sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
    return [(period, user, cnt, rank) for rank, (user, cnt) in enumerate(top, start=1)]


def rank_changes(snapshots: DataFrame) -> DataFrame:
    """Change rows between consecutive snapshots, compared per rank."""
    w = Window.partitionBy("row_num").orderBy("as_of")
    prev = (snapshots.withColumn("_p_uid", F.lag("uid").over(w)).withColumn("_p_cnt", F.lag("cnt").over(w))
                     .withColumn("_first", F.row_number().over(w) == 1))
    changed = prev.where(F.col("_first") | ~F.col("_p_uid").eqNullSafe(F.col("uid"))
                         | ~F.col("_p_cnt").eqNullSafe(F.col("cnt")))
    ops = F.when(F.col("_first"), F.array(F.lit("+I"))).otherwise(F.array(F.lit("-U"), F.lit("+U")))
    exploded = changed.withColumn("op", F.explode(ops))
    old = F.col("op") == "-U"
    return exploded.select(
        F.col("as_of").alias("period_start"), "op",
        F.when(old, F.col("_p_uid")).otherwise(F.col("uid")).alias("uid"),
        F.when(old, F.col("_p_cnt")).otherwise(F.col("cnt")).alias("cnt"),
        "row_num")


def changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of the running top two users, hour by hour of arrival."""
    return rank_changes(running_top_snapshots(read_table(spark, tables_dir, "page_hits")))
