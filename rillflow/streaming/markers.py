"""End-of-input markers for bounded replays of event-time streams.

A stream never knows that its input has ended, so timers and windows waiting for the watermark
stay open.  Once a job has consumed all its input, writing two marker files with a far-future event
time into a control folder that the job also reads, and running the job again from its checkpoint,
closes them: the first marker lifts the watermark past every real event, and the second gives the
stream one more micro-batch in which the expired timers fire.  Jobs recognise markers by their key
and leave them out of every output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rillflow.session import make_folder

MARKER_KEY = "\u0000end-of-input"
# 2200-01-01 00:00:00 UTC in epoch milliseconds: later than any real event, and still within the
# range of the nanosecond timestamps that pandas-based processors receive
MARKER_TS_MS = 7_258_118_400_000


def marker_rows(spark: SparkSession, schema: T.StructType, key_col: str, ts_col: str, step: int) -> DataFrame:
    """One marker row of ``schema``: the marker key, a far-future time in ``ts_col`` and in every
    timestamp column, nulls elsewhere."""
    import datetime as dt
    millis = MARKER_TS_MS - 1_000 + step
    values = []
    for field in schema.fields:
        if field.name == key_col:
            values.append(MARKER_KEY)
        elif field.name == ts_col:
            values.append(millis)
        elif isinstance(field.dataType, T.TimestampType):
            values.append(dt.datetime.fromtimestamp(millis / 1000, tz=dt.timezone.utc))
        else:
            values.append(None)
    return spark.createDataFrame([tuple(values)], schema)


def write_end_of_input(spark: SparkSession, control_folder: str, schema: T.StructType, key_col: str,
                       ts_col: str, count: int = 2) -> None:
    """Drop ``count`` marker files into ``control_folder`` (read with one file per trigger)."""
    for step in range(count):
        marker_rows(spark, schema, key_col, ts_col, step).coalesce(1).write.mode("append").parquet(
            os.path.join(control_folder, f"marker-{step}"))


def run_to_end_of_input(run_job, spark: SparkSession, control_folder: str, schema: T.StructType,
                        key_col: str, ts_col: str, count: int = 2) -> int:
    """Run a bounded job over its input, then signal end of input and run it again to flush.

    ``run_job`` starts the streaming query (with a fixed checkpoint), waits for it to stop and returns the
    number of rows it dropped as late, if it counts them; the sum of both runs is returned.
    Jobs that fire timers need the second marker; jobs that act inside a batch need one.
    """
    dropped = run_job() or 0
    write_end_of_input(spark, control_folder, schema, key_col, ts_col, count)
    return dropped + (run_job() or 0)


def control_stream(spark: SparkSession, control_folder: str, schema: T.StructType) -> DataFrame:
    """The marker folder as a stream, one marker file per micro-batch."""
    make_folder(spark, control_folder)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                 .option("recursiveFileLookup", "true").parquet(control_folder))
