"""Streaming jobs over click, line, payment and order feeds.

Every job takes its input stream and output/checkpoint folders as arguments and runs with the
``availableNow`` trigger: it processes everything present, stops by itself and, restarted with the
same checkpoint, continues after the last committed batch.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.operators import changelog as CL
from rillflow.session import ship_package
from rillflow.sources import lines as P
from rillflow.streaming.sinks import (list_partition_values, read_batches, run_until_done, state_partitions,
                                      write_batch)


def copy_stream(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Append every row of a stream to files under ``path`` (exactly once through the file sink log)."""
    query = (stream.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
                   .outputMode("append").trigger(availableNow=True).start())
    run_until_done(query)


def read_text_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files in ``folder`` as a stream of ``value``; only '\\n' ends a line, so a
    carriage return stays part of its line."""
    reader = spark.readStream.schema("value string").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


# ---------------------------------------------------------------- click lines

CLICKS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("user", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("ts_ms", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType())])


def ingest_line_stream(lines: DataFrame, clicks_table: str, quarantine_table: str, checkpoint: str) -> None:
    """Parse a stream of (line_id, source, value) lines into a clicks table and a quarantine table.

    Each micro-batch is classified once and written to both tables under its batch id, so a batch
    replayed after a restart lands exactly once in one of the two tables.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        classified = P.classify_lines(batch).persist()
        try:
            write_batch(classified.where(F.col("status") == P.STATUS_OK).select(*CLICKS_SCHEMA.fieldNames()),
                        clicks_table, batch_id)
            write_batch(classified.where(F.col("status") != P.STATUS_OK).select(*QUARANTINE_SCHEMA.fieldNames()),
                        quarantine_table, batch_id)
        finally:
            classified.unpersist()

    query = (lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())
    run_until_done(query)


# ---------------------------------------------------------------- per-user counts kept current

COUNTS_SCHEMA = T.StructType([T.StructField("uid", T.StringType()), T.StructField("cnt", T.LongType())])


def _latest_version(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    versions = [v for v in list_partition_values(spark, table, "version") if before is None or v < before]
    return os.path.join(table, f"version={versions[-1]}") if versions else None


def read_upsert_table(spark: SparkSession, table: str) -> DataFrame:
    """Current contents of a table maintained by :func:`upsert_user_counts`."""
    latest = _latest_version(spark, table)
    if latest is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(latest)


def upsert_user_counts(clicks: DataFrame, table: str, checkpoint: str) -> None:
    """Keep ``table`` (uid, cnt = clicks with a URL) current by merging each batch's changed counts.

    The stream aggregates in update mode, so a batch carries only the users whose count changed,
    with their new totals.  Each batch writes a new version of the table: the previous version
    without those users plus their new rows.  The version is named after the batch id and the
    counts are absolute, so replaying a batch rewrites the same version.
    """
    counts = (clicks.where(F.col("user").isNotNull())
                    .groupBy(F.col("user").alias("uid")).agg(F.count("url").alias("cnt")))

    def per_batch(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        target = os.path.join(table, f"version={batch_id}")
        previous = _latest_version(spark, table, before=batch_id)
        if previous:
            current = spark.read.schema(COUNTS_SCHEMA).parquet(previous)
            merged = current.join(changed.select("uid"), "uid", "left_anti").unionByName(changed)
        else:
            merged = changed
        merged.write.mode("overwrite").parquet(target)

    with state_partitions(clicks.sparkSession):
        query = (counts.writeStream.outputMode("update").foreachBatch(per_batch)
                       .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_done(query)


# ---------------------------------------------------------------- chunked delivery to an external writer

class FolderChunkWriter:
    """An external writer that stores delivered chunks as JSON lines, one file per batch and partition.

    The first chunk of a (batch, partition) starts its file afresh and later chunks append to it,
    so a batch delivered again after a restart replaces its earlier copy instead of adding to it.
    ``folder`` must be a folder that all executors mount; other stores need a writer of their own.
    The open file is kept between chunks and closed by :meth:`close` at the end of the partition.
    """

    def __init__(self, folder: str):
        self.folder = folder.removeprefix("file://")
        self._open: dict = {}

    def __call__(self, batch_id: int, partition: int, chunk_no: int, rows: list[dict]) -> None:
        key = (batch_id, partition)
        out = self._open.get(key)
        if out is None or chunk_no == 0:
            if out is not None:
                out.close()
            os.makedirs(self.folder, exist_ok=True)
            name = os.path.join(self.folder, f"b{batch_id:08d}-p{partition:05d}.json")
            out = self._open[key] = open(name, "w" if chunk_no == 0 else "a", encoding="utf-8")
        out.write("".join(json.dumps(row, ensure_ascii=False) + "\n" for row in rows))

    def close(self) -> None:
        for out in self._open.values():
            out.close()
        self._open.clear()

    def __getstate__(self):
        return {"folder": self.folder}

    def __setstate__(self, state):
        self.folder = state["folder"]
        self._open = {}


def deliver_in_chunks(stream: DataFrame, writer: Callable[[int, int, int, list[dict]], None],
                      checkpoint: str, chunk_size: int = 10) -> None:
    """Hand every row of a stream to ``writer`` in chunks of at most ``chunk_size`` rows.

    Chunks are cut inside each task from Arrow batches, carrying a partial chunk from one batch to
    the next; the remainder of a partition is flushed as a shorter last chunk.  The writer receives
    the batch id with every chunk, so it can deduplicate.  Delivery is at least once: after a
    restart the last batch may be delivered again.
    """
    ship_package(stream.sparkSession)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        def deliver(frames):
            import pandas as pd
            from pyspark import TaskContext
            partition = TaskContext.get().partitionId()
            carry: list[dict] = []
            chunk_no = 0
            delivered = 0
            for pdf in frames:
                records = carry + pdf.astype(object).where(pdf.notna(), None).to_dict("records")
                full = len(records) - len(records) % chunk_size
                for start in range(0, full, chunk_size):
                    writer(batch_id, partition, chunk_no, records[start:start + chunk_size])
                    chunk_no += 1
                delivered += full
                carry = records[full:]
            if carry:
                writer(batch_id, partition, chunk_no, carry)
                delivered += len(carry)
            if hasattr(writer, "close"):
                writer.close()
            yield pd.DataFrame({"delivered": [delivered]})

        # spread the work over the cluster's cores even when a batch arrives as a few large splits
        spread = batch.repartition(batch.sparkSession.sparkContext.defaultParallelism)
        spread.mapInPandas(deliver, "delivered long").agg(F.sum("delivered")).collect()

    query = (stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    run_until_done(query)


# ---------------------------------------------------------------- rolled text files

def write_rolling_text(lines: DataFrame, folder: str, checkpoint: str, writers: int = 4,
                       max_lines_per_file: int = 100_000) -> None:
    """Write a stream of text lines (one string column) as UTF-8 files from ``writers`` tasks.

    Files roll at every trigger and whenever a file reaches ``max_lines_per_file`` lines; the file
    sink's log makes a restart neither lose nor repeat lines.
    """
    query = (lines.repartition(writers).writeStream.format("text")
                  .option("path", folder).option("checkpointLocation", checkpoint)
                  .option("maxRecordsPerFile", max_lines_per_file)
                  .trigger(availableNow=True).start())
    run_until_done(query)


# ---------------------------------------------------------------- updating top-N as a changelog

TOP_SCHEMA = T.StructType([T.StructField("uid", T.StringType()), T.StructField("cnt", T.LongType()),
                           T.StructField("row_num", T.IntegerType())])
_SNAPSHOT_SCHEMA = T.StructType(TOP_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def top_users_changelog(counts_stream: DataFrame, n: int, snapshot_table: str, changelog_table: str,
                        checkpoint: str) -> None:
    """Stream the top ``n`` users of an updating count table as a changelog.

    ``counts_stream`` is a streaming aggregate (uid, cnt); in complete mode each batch sees all
    counts.  The batch's top ``n`` is compared with the previous batch's snapshot and the
    difference is written as insert, update-before, update-after and delete rows.  Snapshots and
    changes are stored per batch id, so a replayed batch rewrites the same rows.
    """
    def per_batch(counts: DataFrame, batch_id: int) -> None:
        spark = counts.sparkSession
        order = [F.col("cnt").desc(), F.col("uid").asc()]
        top = (counts.orderBy(*order).limit(n)
                     .withColumn("row_num", F.row_number().over(Window.orderBy(*order))))
        previous = read_batches(spark, snapshot_table, _SNAPSHOT_SCHEMA)
        previous = previous.where(F.col("batch_id") < batch_id)
        last = previous.agg(F.max("batch_id")).first()[0]
        before = previous.where(F.col("batch_id") == F.lit(last)).drop("batch_id") if last is not None \
            else spark.createDataFrame([], TOP_SCHEMA)
        changes = CL.snapshot_changes(before, top.select(*TOP_SCHEMA.fieldNames()), ["row_num"], ["uid", "cnt"])
        write_batch(top.select(*TOP_SCHEMA.fieldNames()), snapshot_table, batch_id)
        write_batch(changes.withColumn("batch", F.lit(batch_id)), changelog_table, batch_id)

    with state_partitions(counts_stream.sparkSession):
        query = (counts_stream.writeStream.outputMode("complete").foreachBatch(per_batch)
                              .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_done(query)


def latest_snapshot(spark: SparkSession, snapshot_table: str) -> DataFrame:
    """The newest snapshot written by :func:`top_users_changelog`."""
    snaps = read_batches(spark, snapshot_table, _SNAPSHOT_SCHEMA)
    last = snaps.agg(F.max("batch_id")).first()[0]
    return snaps.where(F.col("batch_id") == F.lit(last)).select(*TOP_SCHEMA.fieldNames())


# ---------------------------------------------------------------- merged click feeds

def union_click_streams(hits: DataFrame, lines: DataFrame, max_delay: str = "1 minute") -> DataFrame:
    """Merge a click stream (user, url, ts_ms) with a stream of raw click lines into one bag of clicks.

    Every input keeps its own watermark; Spark's default multiple-watermark policy (``min``) makes
    the merged stream's event time advance with the slower input, so a lagging feed does not turn
    the other's rows late.  Rows carry their ``origin`` ('hits' or 'lines').
    """
    def timed(df: DataFrame, origin: str) -> DataFrame:
        return (df.select("user", "url", "ts_ms", F.lit(origin).alias("origin"))
                  .withColumn("event_time", F.timestamp_millis("ts_ms"))
                  .withWatermark("event_time", max_delay))
    return timed(hits, "hits").unionByName(timed(P.parse_clicks(lines), "lines"))
