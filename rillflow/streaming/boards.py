"""A live board of the most viewed pages per sliding window, corrected whenever late clicks change it.

Spark's state holds the number of views per window and page.  A micro-batch hands on only the counts that it
changed, and of those only the highest of each window are written, as ``standings``.  That is enough: counts never
fall, so a page that is on a board now was among the highest of the batch that last changed its count.  Standings
have a few rows per window and batch, however many clicks and pages there are.

A window's board is published to ``boards`` by the batch in which event time passes the window's end, and once
more by every later batch that changes it or the board before it.  Both tables keep a folder per batch, so a batch
replayed after a restart replaces what it wrote before.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.columns import url_path
from rillflow.operators.ranking import top_n_per_group
from rillflow.operators.windows import with_sliding
from rillflow.streaming.sinks import (list_partition_values, run_until_done, state_partitions, use_rocksdb_state,
                                      write_batch)

STANDING_SCHEMA = "window_start long, path string, cnt long"
BOARD_SCHEMA = "window_start long, window_end long, rank int, path string, cnt long, prev_rank int"


@dataclass(frozen=True)
class PageBoards:
    """Boards of ``places`` pages under ``folder``.  ``size_ms`` must be a multiple of ``slide_ms``."""

    folder: str
    size_ms: int = 10_000
    slide_ms: int = 5_000
    places: int = 2

    def _read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """All rows of a table with the ``batch_id`` that wrote them."""
        table, schema = os.path.join(self.folder, name), f"{schema}, batch_id long"
        if not list_partition_values(spark, table, "batch_id"):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(table)

    def _highest(self, counts: DataFrame) -> DataFrame:
        return top_n_per_group(counts, ["window_start"], [F.desc("cnt"), F.asc("path")], self.places)

    def _boards(self, standings: DataFrame) -> DataFrame:
        """Boards by all standings given; the first window has no board before it."""
        latest = standings.groupBy("window_start", "path").agg(F.max("cnt").alias("cnt"))
        board = self._highest(latest).withColumn("rank", F.col("rank").cast("int"))
        before = board.select((F.col("window_start") + self.slide_ms).alias("window_start"), "path", F.col("rank").alias("prev_rank"))
        return board.join(before, ["window_start", "path"], "left").select(
            "window_start", (F.col("window_start") + self.size_ms).alias("window_end"), "rank", "path", "cnt", "prev_rank")

    def add_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Take the counts (window_start, path, cnt) that a micro-batch changed and publish boards that are due."""
        spark = changed.sparkSession
        write_batch(self._highest(changed).drop("rank"), os.path.join(self.folder, "standings"), batch_id)
        standings = self._read(spark, "standings", STANDING_SCHEMA)
        # the newest window starts at the newest event time, rounded down to a slide: windows that end by then are over
        new = F.col("batch_id") == batch_id
        first, passed, now = standings.agg(F.min(F.when(new, F.col("window_start"))), F.max(F.when(~new, F.col("window_start"))),
                                           F.max("window_start")).first()
        start, end = F.col("window_start"), F.col("window_start") + self.size_ms
        if first is None:
            due = self._boards(standings).limit(0)
        else:
            if passed is not None:  # windows that were open until now may be older than all that changed
                first = min(first, passed - self.size_ms + 1)
            touched = standings.where(new).select(F.explode(F.array(start, start + self.slide_ms)).alias("window_start")).distinct()
            boards = self._boards(standings.where(start >= first - self.slide_ms)).where((start >= first) & (end <= now))
            just_over = boards.where(end > passed) if passed is not None else boards
            due = just_over if passed is None else just_over.unionByName(
                boards.where(end <= passed).join(touched, "window_start", "left_semi"))
        write_batch(due, os.path.join(self.folder, "boards"), batch_id)

    def run(self, clicks: DataFrame, checkpoint: str) -> None:
        """Keep boards for a stream of clicks (url, ts_ms) up to the end of the input there is.

        Clicks without a url don't count.  There is no watermark, as every click counts however late it comes:
        state keeps one number per window and page.
        """
        spark = clicks.sparkSession
        views = with_sliding(clicks.where(F.col("url").isNotNull()).select(url_path("url").alias("path"), "ts_ms"),
                             "ts_ms", self.size_ms, self.slide_ms)
        counts = views.groupBy("window_start", "path").agg(F.count(F.lit(1)).alias("cnt"))
        use_rocksdb_state(spark)
        with state_partitions(spark):
            query = (counts.writeStream.outputMode("update").foreachBatch(self.add_batch)
                           .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        run_until_done(query)

    def published(self, spark: SparkSession) -> DataFrame:
        """The board of every window that is over, in its latest version; may be read while the stream runs."""
        boards = self._read(spark, "boards", BOARD_SCHEMA)
        latest = boards.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
        return boards.join(latest, ["window_start", "batch_id"], "left_semi").drop("batch_id")

    def final(self, spark: SparkSession) -> DataFrame:
        """Published boards, and those of the windows still open, for input that has come to its end."""
        newest = self._boards(self._read(spark, "standings", STANDING_SCHEMA))
        published = self.published(spark)
        return published.unionByName(newest.join(published, "window_start", "left_anti"))
