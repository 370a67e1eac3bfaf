"""Upkeep of message archives: rebuilding one from the topic, and merging small files."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curbside.functions.text import parse_event_time
from curbside.functions.wire import decode_messages
from curbside.operators.feeds import RECORD_ID, exactly_once
from curbside.operators.messages import mask_vehicle_fields
from curbside.schema import MESSAGE_COLUMNS
from curbside.sources.archive import scan_archive
from curbside.sources.files import create_marker, newest_numbered_folder, numbered_children

TARGET_BYTES = 256 * 1024 * 1024
_IN_USE = "_IN_USE"


def rebuild_archive(records: DataFrame, archive: str, quarantine: str) -> DataFrame:
    """Write every topic record once: readable ones to ``archive``, the others to ``quarantine``.

    Returns the archive: the record's position, ``message_day`` and the message, heartbeats masked.
    Its folders are split by ``message_day``, the date of the message's own time (null if that is not valid), so a
    reader of one day opens only that day's files. Quarantined records keep key and value and get a ``reason``.
    """
    # Both writes need the decoded records; lost blocks are computed again.
    decoded = decode_messages(exactly_once(records), keep=[*RECORD_ID, "key", "value"]).persist(StorageLevel.DISK_ONLY)
    try:
        day = parse_event_time(F.col("timestamp")).cast("date").alias("message_day")
        good = decoded.where(F.col("error").isNull()).select(*RECORD_ID, day, *MESSAGE_COLUMNS)
        good = mask_vehicle_fields(good)
        # Rebalancing gives few files a day and still spreads a day that holds a large share of all messages.
        good.hint("rebalance", "message_day").write.partitionBy("message_day").parquet(archive)
        bad = decoded.where(F.col("error").isNotNull())
        bad.select(*RECORD_ID, "key", "value", F.col("error").alias("reason")).write.parquet(quarantine)
    finally:
        decoded.unpersist()
    return records.sparkSession.read.schema(good.schema).parquet(archive).select(*good.columns)


def current_archive(spark: SparkSession, path: str) -> str:
    """Folder to read the archive ``path`` from: its newest compacted copy, or itself."""
    newest = newest_numbered_folder(spark, f"{path}-compacted", "copy=", marker=_IN_USE)
    return path if newest is None else newest[1]


def _total_bytes(spark: SparkSession, folder: str) -> int:
    return spark.read.format("binaryFile").load(folder).agg(F.sum("length")).first()[0] or 0


def _checksums(columns: list[str]) -> list[Column]:
    """Number of rows and two order-free checksums over all columns, nulls told apart from text."""
    nulls = F.array(*[F.col(c).isNull() for c in columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    return [F.count(F.lit(1)).alias("n_rows"), *sums]


def _contents(messages: DataFrame) -> dict:
    return messages.agg(*_checksums(messages.columns)).first().asDict()


def compact_archive(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> str:
    """Copy a closed archive into files of about ``target_bytes``; returns the folder now in use.

    Readers find the folder with ``current_archive``. It changes with the creation of one marker file, after the copy
    was found to hold the same rows, so readers see all old files or all new ones, and a failed run changes nothing.
    The old files stay for readers that still use them. Messages appended to ``path`` later are not in the copy.
    """
    if target_bytes <= 0:
        raise ValueError("target_bytes must be positive")
    source = current_archive(spark, path)
    messages = scan_archive(spark, source)
    n_files = max(1, math.ceil(_total_bytes(spark, source) / target_bytes))
    number = max([n for n, _ in numbered_children(spark, f"{path}-compacted", "copy=")], default=0)
    while True:
        number += 1
        copy = f"{path}-compacted/copy={number}"
        # The old files are summed up while they are copied, which saves reading them again for the check.
        old = Observation()
        observed = messages.observe(old, *_checksums(messages.columns))
        # Whole input splits are put together, so no message is shuffled.
        observed.coalesce(n_files).write.parquet(copy)
        # Large files compress better; write again if that leaves them far too small.
        wanted = max(1, math.ceil(_total_bytes(spark, copy) / target_bytes))
        if n_files <= 2 * wanted:
            break
        n_files = wanted
    if _contents(scan_archive(spark, copy)) != old.get:
        raise RuntimeError(f"{copy} does not hold the rows of {source}; {source} stays in use")
    create_marker(spark, f"{copy}/{_IN_USE}")
    return current_archive(spark, path)
