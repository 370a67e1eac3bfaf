"""Spark session settings and the shared work folder for jobs.

Streaming jobs keep their checkpoints and sinks, and batch jobs their written
intermediate tables, under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on shared storage (HDFS, S3,
...) so that a restarted driver or a replacement executor finds it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; any of them can be overridden by the caller.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "curbside",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the package's default settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh private folder; a
    cluster session must name shared storage explicitly.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at shared storage so "
            "streaming checkpoints and written tables survive executor loss"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbside-work-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/curbside/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Later steps start from the files, so a lost executor costs no earlier work and values that
    depend on the layout (random numbers, partition numbers) never change.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``written``, for a large table that only the steps inside the ``with`` block need; its files go at the end."""
    spark = df.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_run_dir(spark, name))
    df.write.parquet(path.toString())
    try:
        yield spark.read.schema(df.schema).parquet(path.toString())
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


_SHIPPED_TO: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a local session.

    Only the notifier runs Python on executors. In local mode the package is
    zipped once per application and handed to ``SparkContext.addPyFile``.
    On a cluster the package is deployed with the job instead (``spark-submit
    --py-files curbside.zip`` or an installed wheel), so nothing is done here.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_TO or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="curbside-pyfiles-")
    archive = os.path.join(folder, "curbside.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as bundle:
        for current, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(current, name)
                    bundle.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED_TO.add(sc.applicationId)
