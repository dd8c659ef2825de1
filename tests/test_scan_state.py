"""What keyed streams keep in their state: little per user, and rows in slots that are taken out one at a time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.streaming import activity, keyed, reminders
from rillflow.streaming.sinks import run_until_done, state_partitions, use_rocksdb_state

START = 1_770_000_000_000


class Entries(dict):
    """Stands in for a map state."""
    updateValue, getValue, removeKey = dict.__setitem__, dict.__getitem__, dict.__delitem__


def test_buffered_rows_are_released_slot_by_slot():
    columns = ["user", "seq", "ts_ms"]
    scan = keyed.OrderedScanProcessor(keyed.RunningCountStep("user", "ts_ms", "seq"), "user", "ts_ms", "seq", columns, T.StructType())
    scan.rows, pending = Entries(), {"slots": {}, "keys": {}}
    rows = [["ann", n, n * keyed.SLOT_MS // 10] for n in range(100)]
    scan._keep(pending, rows[::2])
    scan._keep(pending, rows[1::2])
    released = [sorted(some) for some in scan._released(pending, rows[94][2])]
    assert released == [rows[n:n + 10] for n in range(0, 90, 10)] + [rows[90:95]]
    assert [sorted(some) for some in scan._released(pending, rows[99][2])] == [rows[95:]] and not scan.rows


@pytest.mark.parametrize("job", [activity.activity_stream, reminders.reminder_stream])
def test_state_has_no_entries_per_user(spark, tmp_path, job):
    spark.range(3_000).select(F.format_string("u%d", "id").alias("user"), (START + F.col("id")).alias("ts_ms"), F.lit(0).alias("feed"),
                              "id", F.lit(0).alias("kind")).write.parquet(str(tmp_path / "events"))
    events = spark.readStream.schema("user string, ts_ms long, feed int, id long, kind int").parquet(str(tmp_path / "events"))
    use_rocksdb_state(spark)
    with state_partitions(spark, 2):
        query = job(events, "1 minute").writeStream.format("noop").option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(
            availableNow=True).start()
    run_until_done(query)
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) < 3_000
