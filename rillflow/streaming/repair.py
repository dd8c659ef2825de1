"""Page views per sliding window kept live, with clicks that miss their windows repaired from a late table.

A click misses a window when the watermark passed the window's end, plus the time allowed for corrections,
before the click arrived.  Every micro-batch leaves three small things under its batch id, so that a batch
replayed after a restart replaces what it wrote before:

- ``live``: views per url and slide-wide pane, with the number of windows that they missed.  A click is
  counted once here, not once per window.
- ``late``: every click that missed a window.
- ``marks``: one row, the newest event time so far, from which the next batch takes its watermark.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillflow.functions.columns import floor_div_by, floor_start
from rillflow.operators.lateness import with_arrival_watermark
from rillflow.streaming.sinks import batch_path, list_partition_values, read_batches, run_until_done, write_batch

LIVE_SCHEMA = "url string, pane long, missed int, views long"
LATE_SCHEMA = "seq long, user string, url string, ts_ms long, ingest_ts timestamp, watermark_ms long, pane long, missed int"
MARK_SCHEMA = "arrival long, before long, newest long"
_SPAN = 60                   # windows' lengths of time that a task takes of a url at once
_TASK_PANES = 250_000        # panes whose windows a task counts; their ends take some 300 bytes each while sorted


@dataclass(frozen=True)
class WindowCounts:
    """Live page views under ``folder``.  ``size_ms`` must be a multiple of ``slide_ms``."""

    folder: str
    size_ms: int = 10_000
    slide_ms: int = 2_000
    delay_ms: int = 5_000
    lateness_ms: int = 60_000

    def _table(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def _mark_before(self, spark: SparkSession, batch_id: int) -> tuple[int | None, int | None, int | None]:
        """Latest arrival of all earlier batches, newest event time ahead of that arrival, and newest of all."""
        earlier = [b for b in list_partition_values(spark, self._table("marks"), "batch_id") if b < batch_id]
        if not earlier:
            return None, None, None
        return tuple(spark.read.schema(MARK_SCHEMA).parquet(batch_path(self._table("marks"), earlier[-1])).first())

    def add_batch(self, clicks: DataFrame, batch_id: int) -> None:
        """Count one micro-batch of clicks (seq, user, url, ts_ms, ingest_ts).

        Batches come in order of arrival; two may share an arrival time.  A click that carries an earlier arrival
        time than the batches before it is judged by the mark ahead of their latest arrival.
        """
        spark = clicks.sparkSession
        mark = self._mark_before(spark, batch_id)
        arrival, before, newest = (F.lit(value).cast("long") for value in mark)
        carried = F.when(F.unix_micros("ingest_ts") > arrival, newest).otherwise(before)
        marked = with_arrival_watermark(clicks, "ts_ms", "ingest_ts", out="_seen").withColumn("_seen", F.greatest("_seen", carried))
        watermark = F.col("_seen") - self.delay_ms
        # the pane's first window ends one slide after the pane starts, its last one size_ms after
        passed = floor_div_by(watermark - F.col("pane") - self.lateness_ms, self.slide_ms)
        missed = F.greatest(F.lit(0), F.least(F.lit(self.size_ms // self.slide_ms), F.coalesce(passed, F.lit(0)))).cast("int")
        judged = marked.withColumn("pane", floor_start("ts_ms", self.slide_ms)).withColumn("missed", missed)
        # kept for the three results below, so that clicks meet their watermarks only once
        judged = judged.withColumn("watermark_ms", watermark).persist(StorageLevel.DISK_ONLY)
        try:
            viewed = judged.where(F.col("url").isNotNull())
            write_batch(viewed.groupBy("url", "pane", "missed").agg(F.count(F.lit(1)).alias("views")), self._table("live"), batch_id)
            write_batch(viewed.where(F.col("missed") > 0).select(*StructType.fromDDL(LATE_SCHEMA).fieldNames()),
                        self._table("late"), batch_id)
            # what was seen never falls with arrival, so the highest is that of the latest
            last, seen, top = judged.agg(F.max(F.unix_micros("ingest_ts")), F.max("_seen"), F.max("ts_ms")).first()
        finally:
            judged.unpersist()
        if last is not None:
            newer = mark[0] is None or last >= mark[0]
            mark = (last if newer else mark[0], seen if newer else mark[1], top if mark[2] is None else max(top, mark[2]))
        write_batch(spark.createDataFrame([mark], MARK_SCHEMA).coalesce(1), self._table("marks"), batch_id)

    def run(self, clicks: DataFrame, checkpoint: str) -> None:
        """Count a stream of clicks up to the end of the input there is."""
        run_until_done(clicks.writeStream.foreachBatch(self.add_batch).option("checkpointLocation", checkpoint)
                             .trigger(availableNow=True).start())

    def _window_tasks(self, spark: SparkSession) -> int:
        """Tasks among which windows are counted.  Adaptive execution would size them by the panes' few shuffled bytes."""
        panes = read_batches(spark, self._table("live"), StructType.fromDDL(LIVE_SCHEMA)).count()
        return max(spark.sparkContext.defaultParallelism, -(-panes // _TASK_PANES))

    def _window_counts(self, panes: DataFrame) -> DataFrame:
        """(url, window_start, live, late) from views per pane: those that are ``late`` count for the windows they missed.

        A pane's views count for a row of windows.  Tasks take a url's rows of windows by spans of time, sort their ends
        and keep running totals between them, so they hold two rows per pane and never a table of all windows.
        """
        span, first = _SPAN * self.size_ms, F.col("pane") + self.slide_ms - self.size_ms
        counted = first + F.col("missed") * self.slide_ms        # the first window that the clicks did not miss
        begin, end = F.when(F.col("late"), first).otherwise(counted), F.when(F.col("late"), counted).otherwise(F.col("pane") + self.slide_ms)
        spans = F.sequence(floor_div_by(begin, span), floor_div_by(end - 1, span))
        edge = F.when(F.col("sign") > 0, F.greatest(begin, F.col("span") * span)).otherwise(F.least(end, (F.col("span") + 1) * span))
        edges = (panes.where(begin < end).withColumn("span", F.explode(spans)).repartition(self._window_tasks(panes.sparkSession), "url", "span")
                      .withColumn("sign", F.explode(F.array(F.lit(1), F.lit(-1))))
                      .select("url", "span", edge.alias("edge"), "late", (F.col("sign") * F.col("views")).alias("change")))
        in_order = Window.partitionBy("url", "span").orderBy("edge")
        so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        live, late = (F.sum(F.when(kind, F.col("change")).otherwise(0)).over(so_far) for kind in (~F.col("late"), F.col("late")))
        totals = edges.select("url", "edge", F.lead("edge").over(in_order).alias("next"), live.alias("live"), late.alias("late"))
        starts = F.sequence("edge", F.col("next") - self.slide_ms, F.lit(self.slide_ms).cast("long"))
        return totals.where("next > edge AND live + late > 0").select("url", F.explode(starts).alias("window_start"), "live", "late")

    def _live_panes(self, spark: SparkSession) -> DataFrame:
        panes = read_batches(spark, self._table("live"), StructType.fromDDL(LIVE_SCHEMA))
        return panes.where(F.col("url").isNotNull()).withColumn("late", F.lit(False))

    def live_counts(self, spark: SparkSession) -> DataFrame:
        """(url, window_start, views) as counted so far without the late table; may be read while the stream runs."""
        return self._window_counts(self._live_panes(spark)).select("url", "window_start", F.col("live").alias("views"))

    def late_clicks(self, spark: SparkSession) -> DataFrame:
        """Every click that missed at least one of its windows, with the number it ``missed``."""
        return read_batches(spark, self._table("late"), StructType.fromDDL(LATE_SCHEMA))

    def repaired_counts(self, spark: SparkSession) -> DataFrame:
        """Counts per url and window with the late table merged in, so that no view is missing from ``cnt``."""
        missed = self.late_clicks(spark).groupBy("url", "pane", "missed").agg(F.count(F.lit(1)).alias("views"))
        both = self._window_counts(self._live_panes(spark).unionByName(missed.withColumn("late", F.lit(True))))
        return both.select("url", "window_start", (F.col("window_start") + self.size_ms).alias("window_end"),
                           F.col("live").alias("live_cnt"), F.col("late").alias("missed_cnt"),
                           (F.col("live") + F.col("late")).alias("cnt"))
