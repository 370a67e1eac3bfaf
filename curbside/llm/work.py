"""Helpers the corpus operators share: table loading, written steps and Python on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.session import ship_package, written


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def map_batches(
    df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(step, schema)


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Identity of a document row: its id and a hash of its text.

    Rows that agree in both are copies with the same outcome, so joins on this key are right for
    null and repeated ids too (nulls inside a struct compare equal).
    """
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"))


def keyed_rows(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as one column ``row`` beside their ``key``, so that no column name can clash."""
    return df.select(row_key().alias("key"), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))


def balanced_sample(df: DataFrame, class_column: str, rows: int) -> DataFrame:
    """About ``rows`` random rows, equally many of each class; classes with fewer stay whole.

    Every row is drawn on its own, so copies of one row are no more likely to all be in or out.
    """
    sizes = {r[class_column]: r["count"] for r in df.groupBy(class_column).count().collect()}
    return df.sampleBy(class_column, {name: min(1.0, rows / len(sizes) / n) for name, n in sizes.items()}, seed=0)
