"""Reading the Parquet message archive and other folders written by streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from curbside.schema import MESSAGE_SCHEMA
from curbside.sources.files import path_exists


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder with ``schema``; an empty table if nothing was written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def scan_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the message archive folder with the declared message schema.

    The folder is read as a whole (not through a file glob), so a folder
    written by a streaming file sink is read through the sink's commit log:
    files of uncommitted or failed batches are not seen.
    """
    return read_parquet_or_empty(spark, path, MESSAGE_SCHEMA)
