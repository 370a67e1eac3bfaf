"""Folder operations on any Hadoop-compatible file system (local, HDFS, S3, ...).

Only metadata calls run on the driver: existence checks, folder creation and
listing of sub-folder names.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hadoop_path = _fs_and_path(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, hadoop_path = _fs_and_path(spark, path)
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create folder ``path`` (and parents) if missing."""
    fs, hadoop_path = _fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path``."""
    fs, hadoop_path = _fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def newest_numbered_folder(
    spark: SparkSession, path: str, prefix: str, before: int | None = None, marker: str = "_SUCCESS"
) -> tuple[int, str] | None:
    """The committed sub-folder ``<prefix><n>`` of ``path`` with the largest n
    (below ``before`` if given), as ``(n, full path)``; None if there is none.

    A folder counts as committed once the file ``marker`` is in it, by default the one that Spark writes.
    """
    for number, folder in numbered_children(spark, path, prefix):
        if before is not None and number >= before:
            continue
        if path_exists(spark, f"{folder}/{marker}"):
            return number, folder
    return None


def numbered_children(spark: SparkSession, path: str, prefix: str) -> list[tuple[int, str]]:
    """Sub-folders ``<prefix><n>`` of ``path`` as ``(n, full path)``, largest n first."""
    fs, root = _fs_and_path(spark, path)
    if not fs.exists(root):
        return []
    children = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            children.append((int(name[len(prefix):]), status.getPath().toString()))
    return sorted(children, reverse=True)


def newest_blocked_folder(
    spark: SparkSession, path: str, prefix: str, block_size: int, before: int | None = None
) -> tuple[int, str] | None:
    """Like ``newest_numbered_folder`` for folders laid out as
    ``block=<n // block_size>/<prefix><n>``: only the block names and the
    newest blocks are listed, so the cost does not grow with the number of
    folders written over a long-running stream.
    """
    for block, block_path in numbered_children(spark, path, "block="):
        if before is not None and block * block_size >= before:
            continue
        found = newest_numbered_folder(spark, block_path, prefix, before)
        if found is not None:
            return found
    return None


def blocked_folder(path: str, prefix: str, number: int, block_size: int) -> str:
    """Location of folder ``<prefix><number>`` in the blocked layout under ``path``."""
    return f"{path}/block={number // block_size}/{prefix}{number}"
