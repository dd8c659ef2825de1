"""Alerts for repeated failed logins on a stream of sign-in attempts.

Every micro-batch runs three steps on Spark DataFrames:

1. **lateness** - an attempt is ignored when its time is more than the disorder tolerance below
   the largest time among attempts that arrived strictly earlier: the largest time of earlier
   batches (stored per batch id) combined with the arrival-order maximum inside the batch;
2. **release** - accepted attempts wait until no later arrival can precede them, i.e. until their
   time is below the newest time seen minus the tolerance, and are then final in (time, id) order;
3. **matching** - n adjacent failures of a user within the time bound raise an alert; the last
   n - 1 released attempts of every user are kept so that runs continue across batches.

State (the high-water mark, waiting attempts and per-user tails) and alerts are written under the
batch id, and each batch reads the state of the batch before it, so a replayed batch recomputes
and rewrites exactly the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.operators import lateness as L
from rillflow.operators import sequences as S
from rillflow.streaming.markers import MARKER_KEY
from rillflow.streaming.sinks import list_partition_values, run_until_done, write_batch

ALERT_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("first_ts", T.LongType()),
                             T.StructField("last_ts", T.LongType())])
_ATTEMPT_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("ts_ms", T.LongType()),
                                T.StructField("attempt_id", T.LongType()), T.StructField("fail", T.BooleanType())])
_HWM_SCHEMA = T.StructType([T.StructField("hwm", T.LongType())])


def _read_state(spark, folder: str, batch_id: int | None, schema: T.StructType) -> DataFrame:
    if batch_id is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(folder, f"batch_id={batch_id}"))


def alert_batch(batch: DataFrame, batch_id: int, state_folder: str, alerts_table: str,
                disorder_ms: int, within_ms: int, n: int) -> None:
    """Process one micro-batch of attempts (see the module description)."""
    spark = batch.sparkSession
    hwm_folder, pending_folder, tail_folder = (os.path.join(state_folder, x) for x in ("hwm", "pending", "tail"))
    earlier = [b for b in list_partition_values(spark, hwm_folder, "batch_id") if b < batch_id]
    prev = earlier[-1] if earlier else None
    hwm_prev = _read_state(spark, hwm_folder, prev, _HWM_SCHEMA).first()
    hwm_prev = hwm_prev["hwm"] if hwm_prev else None

    batch = batch.persist()
    try:
        marked = L.with_arrival_watermark(batch.select("user_id", "ts_ms", "attempt_id", "status", "received_ts"),
                                          "ts_ms", "received_ts", delay_ms=0)
        seen = F.greatest(F.col("watermark_ms"), F.lit(hwm_prev).cast("bigint"))
        accepted = (marked.where(seen.isNull() | (F.col("ts_ms") >= seen - F.lit(disorder_ms)))
                          .select("user_id", "ts_ms", "attempt_id",
                                  F.coalesce(F.col("status") == "fail", F.lit(False)).alias("fail")))
        batch_max = batch.agg(F.max("ts_ms")).first()[0]
        hwm = max(v for v in (hwm_prev, batch_max) if v is not None) if (hwm_prev, batch_max) != (None, None) else None

        pool = _read_state(spark, pending_folder, prev, _ATTEMPT_SCHEMA).unionByName(accepted)
        frontier = F.lit(hwm - disorder_ms if hwm is not None else None).cast("bigint")
        released = pool.where(F.col("ts_ms") < frontier).withColumn("_new", F.lit(True))
        waiting = pool.where(~(F.col("ts_ms") < frontier) | frontier.isNull())

        tail = _read_state(spark, tail_folder, prev, _ATTEMPT_SCHEMA).withColumn("_new", F.lit(False))
        history = tail.unionByName(released).persist()
        matches = S.adjacent_matches(history, "user_id", "ts_ms", "attempt_id", F.col("fail"), n, within_ms=within_ms)
        fresh = matches.join(released.select("user_id", F.col("ts_ms").alias("last_ts")).distinct(),
                             ["user_id", "last_ts"], "left_semi")
        alerts = fresh.where(F.col("user_id") != F.lit(MARKER_KEY)).select(*ALERT_SCHEMA.fieldNames())
        write_batch(alerts, alerts_table, batch_id)

        last = Window.partitionBy("user_id").orderBy(F.col("ts_ms").desc(), F.col("attempt_id").desc())
        new_tail = (history.withColumn("_r", F.row_number().over(last)).where(F.col("_r") < n)
                           .select(*_ATTEMPT_SCHEMA.fieldNames()))
        write_batch(new_tail, tail_folder, batch_id)
        write_batch(waiting.select(*_ATTEMPT_SCHEMA.fieldNames()), pending_folder, batch_id)
        write_batch(spark.createDataFrame([(hwm,)], _HWM_SCHEMA), hwm_folder, batch_id)
        history.unpersist()
    finally:
        batch.unpersist()


def login_alerts(attempts: DataFrame, alerts_table: str, state_folder: str, checkpoint: str,
                 disorder_ms: int = 3_000, within_ms: int = 10_000, n: int = 3) -> int:
    """Run the alert job over a stream of attempts (user_id, ts_ms, attempt_id, status, received_ts).

    Returns the number of rows dropped as late.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        alert_batch(batch, batch_id, state_folder, alerts_table, disorder_ms, within_ms, n)

    query = (attempts.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
                     .trigger(availableNow=True).start())
    return run_until_done(query)
