"""Jobs that write the clicks out: evenly balanced files and shards by a fixed user rule."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import routing
from rillflow.plans.clicks import routed_shards
from rillflow.session import run_folder
from rillflow.sources.tables import read_table

_CLICK_COLUMNS = ["seq", "user", "url", "ts_ms"]


def balanced_write(spark: SparkSession, tables_dir: str, n_outputs: int = 4) -> DataFrame:
    """Write the clicks as four outputs of (almost) equal row counts and read them back."""
    clicks = read_table(spark, tables_dir, "page_hits").select(*_CLICK_COLUMNS)
    path = os.path.join(run_folder(spark, "balanced_write"), "clicks")
    routing.write_balanced(clicks, path, n_outputs)
    return spark.read.schema(clicks.schema).parquet(path).select(*_CLICK_COLUMNS)


BALANCED_WRITE_SQL = """SELECT seq, "user", url, ts_ms FROM page_hits"""


def routed_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clicks sharded by user rule (guest 0, probe-bot 1, qa_tester 2, others 3); read back."""
    clicks = routed_shards(read_table(spark, tables_dir, "page_hits").select(*_CLICK_COLUMNS))
    path = os.path.join(run_folder(spark, "routed_write"), "clicks")
    routing.write_sharded(clicks, path, "shard")
    back = spark.read.schema(clicks.drop("shard").schema).parquet(path)
    return back.select(F.col("shard").cast("int"), *_CLICK_COLUMNS)


ROUTED_WRITE_SQL = """
SELECT CAST(CASE "user" WHEN 'guest' THEN 0 WHEN 'probe-bot' THEN 1 WHEN 'qa_tester' THEN 2 ELSE 3 END AS INTEGER)
       AS shard, seq, "user", url, ts_ms
FROM page_hits
"""
