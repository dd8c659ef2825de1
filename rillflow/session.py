"""Spark session helpers and the shared working folder for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes: UTC times and adaptive query execution.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(app_name: str = "rillflow", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return the active session, creating one with the library's defaults when there is none."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, S3, ...).  Only a local-mode session
    without the setting gets a private temporary folder, kept for the life of the application, so
    that tests and notebooks work.
    """
    sc = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
            or _ROOTS.get(sc.applicationId))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = _ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="rillflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def make_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` on whatever file system it names (local, HDFS, S3, ...)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)
    return path


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job (outputs plus checkpoints)."""
    return make_folder(spark, os.path.join(checkpoint_root(spark), "rillflow-runs", job, uuid.uuid4().hex))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package's code available to the Python workers of ``spark`` (once per application).

    Jobs that run Python on executors (pandas scans, sketches, stateful processors, sinks) refer to
    the package's functions and classes.  They are pickled by value, so a worker needs no copy of
    the package; a zip of the package, which Spark's driver serves to the executors through
    ``addPyFile``, also covers anything reached by reference.
    """
    import zipfile

    from pyspark import cloudpickle

    import rillflow

    cloudpickle.register_pickle_by_value(rillflow)
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="rillflow-package-"), "rillflow.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
