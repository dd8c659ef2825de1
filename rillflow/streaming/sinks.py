"""Sinks for ``foreachBatch``: per-batch folders that make a replayed batch overwrite, not repeat.

Spark replays the last micro-batch after a restart when its commit was not recorded.  Writing each
batch to ``<table>/batch_id=<id>`` with overwrite semantics makes such a replay rewrite the same
files, so the table holds every row exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_partition_values(spark: SparkSession, table: str, column: str) -> list[int]:
    """The integer values of the ``column=<value>`` sub-folders of ``table``, ascending."""
    if not path_exists(spark, table):
        return []
    fs, p = _fs_path(spark, table)
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(int(name[len(prefix):]))
    return sorted(values)


def batch_path(table: str, batch_id: int) -> str:
    return os.path.join(table, f"batch_id={batch_id}")


def write_batch(df: DataFrame, table: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to its own folder of ``table``, replacing a previous attempt."""
    df.write.mode("overwrite").format(fmt).save(batch_path(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows written by :func:`write_batch`, without the batch id (an empty table if none)."""
    if not list_partition_values(spark, table, "batch_id"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())


def run_until_done(query: StreamingQuery) -> int:
    """Wait for an ``availableNow`` query to stop by itself and re-raise its failure, if any.

    Returns how many rows its stateful operators dropped because they came behind the watermark.
    """
    query.awaitTermination()
    query.stop()
    error = query.exception()
    if error is not None:
        raise error
    return sum(operator["numRowsDroppedByWatermark"] for progress in query.recentProgress
               for operator in progress["stateOperators"])


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed processors with several state variables need the RocksDB state store; a query records
    the provider in its checkpoint when it first starts."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


# Input files that a state partition takes at once.  Their rows are sorted by state key, where they need some ten
# times as much memory as in compressed files.
STATE_PARTITION_BYTES = 16 << 20


def partitions_for(spark: SparkSession, input_bytes: int) -> int:
    """State partitions for a stream that starts with so much input: the cluster's parallelism, more for large input."""
    return max(spark.sparkContext.defaultParallelism, -(-input_bytes // STATE_PARTITION_BYTES))


class state_partitions:
    """Context manager: start a stateful stream with ``n`` state partitions (default: the cluster's
    parallelism), restoring the session's shuffle setting afterwards.

    A stream fixes its number of state partitions when it first starts and keeps it in the
    checkpoint, so the value only matters for the first run.
    """

    def __init__(self, spark: SparkSession, n: int | None = None):
        self.spark = spark
        self.n = n or spark.sparkContext.defaultParallelism
        self.saved = None

    def __enter__(self):
        self.saved = self.spark.conf.get("spark.sql.shuffle.partitions")
        self.spark.conf.set("spark.sql.shuffle.partitions", str(self.n))
        return self

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.shuffle.partitions", self.saved)
        return False


def append_stream(rows: DataFrame, table: str, checkpoint: str, partitions: int | None = None) -> int:
    """Append a stateful stream's rows to a Parquet table; the sink's log keeps restarts exactly-once.

    Runs over the input there is, then returns the number of rows dropped as late.  ``partitions`` is for the state,
    see :class:`state_partitions`.
    """
    use_rocksdb_state(rows.sparkSession)
    with state_partitions(rows.sparkSession, partitions):
        query = (rows.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
                     .outputMode("append").trigger(availableNow=True).start())
    return run_until_done(query)
