"""Loading the tables a job reads from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.schema import MESSAGE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def load_messages(spark: SparkSession, data_dir: str, name: str = "message_archive") -> DataFrame:
    """Read a message table with the declared message schema (no footer inference)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, name))
