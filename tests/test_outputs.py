"""Outputs of large tables are written by more tasks, not by larger ones."""

from __future__ import annotations
from rillflow.plans import streams
from tests.tables import clicks, write_tables


def test_text_files_roll_after_a_limited_amount_of_input(spark, tmp_path):
    hits = clicks(*[("ann", "./home", 1_000 * n) for n in range(1, 25)])
    folder = write_tables(spark, str(tmp_path), page_hits=hits)
    table = f"{folder}/page_hits.parquet"
    spark.read.parquet(table).repartition(2).write.mode("append").parquet(table)
    lines = streams.rolling_text_sink(spark, folder, batch_bytes=1)
    assert lines.count() == 48 and len(lines.inputFiles()) > 4  # four writers per micro-batch
