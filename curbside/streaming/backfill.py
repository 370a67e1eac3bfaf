"""Backfilling historical tickets into the message topic, and on into the archive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbside.operators.messages import encode_messages
from curbside.operators.tickets import project_tickets, tickets_to_messages
from curbside.sources.tickets import scan_tickets
from curbside.sources.topics import Topic, publish, read_stream
from curbside.streaming.archive import archive_stream


def backfill_tickets(spark: SparkSession, csv_path: str, topic: Topic) -> None:
    """Publish one wire-JSON message per ticket row of the CSV export(s) at ``csv_path``.

    Columns are taken by header name and every cell as text; a ticket whose
    violation code is not an integer fails the job. History carries no key
    (no drone), so records spread over the topic's partitions. The job is a
    single pass with no shuffle.
    """
    messages = tickets_to_messages(scan_tickets(spark, csv_path))
    publish(encode_messages(messages), topic)


def backfill_exports(spark: SparkSession, csv_paths: list[str], topic: Topic) -> None:
    """Publish one message per ticket of several exports, whose headers may differ in order and extent.

    Every file's columns are bound by its own header. A file that lacks a needed column, or has it
    twice, raises an error before anything is published.
    """
    exports = [project_tickets(scan_tickets(spark, path)) for path in csv_paths]
    publish(encode_messages(tickets_to_messages(reduce(DataFrame.unionByName, exports))), topic)


def history_to_archive(
    spark: SparkSession,
    csv_path: str,
    topic: Topic,
    archive: str,
    checkpoint: str,
) -> StreamingQuery:
    """Backfill the tickets into ``topic``, then archive the topic as Parquet.

    Returns the archive query (all available records, then stop).
    """
    backfill_tickets(spark, csv_path, topic)
    return archive_stream(read_stream(spark, topic), archive, checkpoint)
