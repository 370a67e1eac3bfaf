"""The archive job: every record of the message topic, parsed leniently,
appended to a Parquet folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.wire import parse_messages


def archive_stream(
    records: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Parse each streaming record into the 17 message columns and append it
    to the Parquet archive at ``path``; nothing is filtered out.

    The file sink commits each micro-batch atomically in its own log, and
    ``checkpoint`` holds the read progress, so a restarted query neither
    loses nor repeats records. ``trigger`` defaults to all available data.
    """
    writer = (
        parse_messages(records)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def timed_archive(records: DataFrame, path: str, checkpoint: str, seconds: int) -> StreamingQuery:
    """Run the archive job committing one batch of files every ``seconds``."""
    if seconds <= 0:
        raise ValueError("the commit interval must be a positive number of seconds")
    return archive_stream(records, path, checkpoint, trigger={"processingTime": f"{seconds} seconds"})


def resume_archive(records: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Restart the archive job from the progress saved in ``checkpoint``,
    archiving everything that arrived since, then stopping."""
    return archive_stream(records, path, checkpoint, trigger={"availableNow": True})
