"""Rows that reach a stream after its watermark has passed them.

Spark leaves such rows out of stateful operators and reports only how many there were.  A job that must
count every row takes the results of their keys from a batch run over all rows instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def late_keys(table: DataFrame, key: str, ts_col: str, max_delay: str) -> DataFrame:
    """The distinct keys of all rows that a stream over the files of ``table`` can have dropped as late.

    These are rows more than ``max_delay`` behind a row in an earlier file, since a stream's batches
    consist of whole files in the order of their modification.  Files modified at the same time count as
    earlier than one another.  ``ts_col`` holds epoch milliseconds.
    """
    stamped = table.select(key, ts_col, F.col("_metadata.file_modification_time").alias("_modified"),
                           F.col("_metadata.file_path").alias("_file"))
    times = stamped.groupBy("_modified").agg(F.max(ts_col).alias("_newest"), F.count_distinct("_file").alias("_files"))
    earlier = Window.orderBy("_modified").rowsBetween(Window.unboundedPreceding, -1)  # a row per time, not per event
    marks = times.select("_modified", F.greatest(F.max("_newest").over(earlier), F.when(F.col("_files") > 1, F.col("_newest")))
                         .alias("_mark"))
    delay = F.unix_millis(F.timestamp_millis(F.lit(0)) + F.expr(f"INTERVAL {max_delay}"))
    return stamped.join(marks, "_modified").where(F.col(ts_col) < F.col("_mark") - delay).select(key).distinct()


def replace_late_keys(results: DataFrame, keys: DataFrame, key: str, batch: Callable[[], DataFrame]) -> DataFrame:
    """``results`` with the rows of ``keys`` taken from ``batch()``, the same job over all rows.

    ``keys`` has them in a column ``key``, as the results do.  Spark restricts the batch job's input to
    them where it is grouped by the key.
    """
    columns = results.columns
    fresh = batch().join(keys, key, "left_semi")
    return results.join(keys, key, "left_anti").select(columns).unionByName(fresh.select(columns))
