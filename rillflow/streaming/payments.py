"""Payment reconciliation between two live feeds with Spark's stream-stream outer join.

An app report and a provider notice of the same order pair when their times differ by at most the
tolerance.  Pairs are emitted as soon as both sides are seen; a row with no partner is emitted as
unmatched once the watermark has passed its time plus the tolerance, after which Spark drops it
from the join state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.streaming.sinks import run_until_done, state_partitions

OUTCOME_COLUMNS = ["order_id", "outcome", "app_ts", "provider_ts", "platform"]


def reconcile_streams(app: DataFrame, provider: DataFrame, max_delay: str, tolerance_ms: int = 1_000) -> DataFrame:
    """Stream of (order_id, outcome, app_ts, provider_ts, platform): 'completed', 'third failed'
    (app row without provider notice) or 'app failed' (provider notice without app report).  Rows more than ``max_delay`` behind the newest are dropped."""
    a = (app.select(F.col("order_id").alias("a_order"), F.col("ts_ms").alias("app_ts"))
            .withColumn("a_time", F.timestamp_millis("app_ts")).withWatermark("a_time", max_delay))
    p = (provider.select(F.col("order_id").alias("p_order"), F.col("ts_ms").alias("provider_ts"), "platform")
                 .withColumn("p_time", F.timestamp_millis("provider_ts")).withWatermark("p_time", max_delay))
    tolerance = F.expr(f"INTERVAL {tolerance_ms} MILLISECONDS")
    cond = ((F.col("a_order") == F.col("p_order"))
            & (F.col("p_time") >= F.col("a_time") - tolerance) & (F.col("p_time") <= F.col("a_time") + tolerance))
    joined = a.join(p, cond, "full_outer")
    outcome = (F.when(F.col("app_ts").isNotNull() & F.col("provider_ts").isNotNull(), F.lit("completed"))
                .when(F.col("provider_ts").isNull(), F.lit("third failed"))
                .otherwise(F.lit("app failed")))
    return joined.select(F.coalesce("a_order", "p_order").alias("order_id"), outcome.alias("outcome"),
                         "app_ts", "provider_ts", "platform")


def write_outcomes(outcomes: DataFrame, path: str, checkpoint: str) -> int:
    """Append outcomes to a Parquet results table; the file sink log keeps restarts exactly-once.

    Returns the number of rows dropped as late.
    """
    with state_partitions(outcomes.sparkSession):
        query = (outcomes.writeStream.format("parquet").option("path", path)
                         .option("checkpointLocation", checkpoint)
                         .outputMode("append").trigger(availableNow=True).start())
    return run_until_done(query)
