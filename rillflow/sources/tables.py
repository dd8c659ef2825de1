"""Explicit schemas and readers for the shop's tables.

Schemas are fixed, never inferred: a reader that infers types scans the data twice and can change
its mind between runs.  Times named ``ts_ms`` are epoch milliseconds; ``*_ts`` columns are UTC
timestamps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "page_hits": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]),
    "log_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "login_attempts": T.StructType([
        T.StructField("attempt_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("received_ts", T.TimestampType()),
    ]),
    "gateway_logins": T.StructType([
        T.StructField("attempt_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("received_ts", T.TimestampType()),
    ]),
    "order_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]),
    "app_payments": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]),
    "provider_payments": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]),
    "action_rules": T.StructType([
        T.StructField("rule_id", T.LongType()),
        T.StructField("action1", T.StringType()),
        T.StructField("action2", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
    ]),
    "fsm_transitions": T.StructType([
        T.StructField("from_state", T.StringType()),
        T.StructField("input", T.StringType()),
        T.StructField("to_state", T.StringType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table: ``<tables_dir>/<name>.parquet`` (a file or a folder of files)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def table_bytes(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Size of a table's files, on whatever file system they are."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one shop table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read one shop table as a stream of new Parquet files, with its declared schema.

    A micro-batch takes all new files, or as many as one of the limits allows, at least one.

    A table stored as a single file is watched through its folder with a file-name filter,
    because a streaming file source always lists a folder.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
