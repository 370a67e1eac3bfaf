"""Streaming jobs run to completion over the topic tables of a data folder.

The message and alert topics are read as file streams straight from the
folder (``drone_feed.parquet``, ``alert_feed.parquet``). Sinks, checkpoints
and intermediate topics go to a fresh folder under the session's shared work
folder (``spark.checkpoint.dir``). Each job drains what is available, stops,
and returns what its sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.alerts import header_value
from curbside.operators.messages import drone_key, encode_messages
from curbside.plans.defaults import DEFAULT_FROM_ADDR, DEFAULT_MAP_URL, DEFAULT_TO_ADDR
from curbside.plans.tables import load_messages, table_path
from curbside.schema import OUTBOX_COLUMNS, OUTBOX_SCHEMA
from curbside.session import new_run_dir
from curbside.sources.archive import read_parquet_or_empty, scan_archive
from curbside.sources.files import ensure_folder, is_folder, path_exists
from curbside.sources.senders import SpoolSender
from curbside.sources.topics import Topic, publish, read_batch, read_stream
from curbside.streaming import alerts as alert_streams
from curbside.streaming import archive as archive_streams
from curbside.streaming import report as report_streams
from curbside.streaming import silence, tickets, unmailed
from curbside.streaming.pipeline import PipelineConfig, run_pipeline

# Topic names of the deployed system.
MESSAGE_TOPIC = "DroneStream"
ALERT_TOPIC = "AlertStream"


def recorded_topic(spark: SparkSession, name: str, data_dir: str, table: str) -> Topic:
    """Topic ``name`` as recorded in table ``table`` of ``data_dir``.

    A table written by Spark is a folder of part files and is read as the
    topic folder; a single Parquet file is picked out of ``data_dir`` by name.
    """
    path = table_path(data_dir, table)
    if is_folder(spark, path):
        return Topic.files(name, path)
    return Topic.files(name, data_dir, file_name=f"{table}.parquet")


def message_topic(spark: SparkSession, data_dir: str) -> Topic:
    """The message topic as recorded in ``drone_feed``."""
    return recorded_topic(spark, MESSAGE_TOPIC, data_dir, "drone_feed")


def alert_topic(spark: SparkSession, data_dir: str) -> Topic:
    """The alert topic as recorded in ``alert_feed``."""
    return recorded_topic(spark, ALERT_TOPIC, data_dir, "alert_feed")


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def archive_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every message record as Parquet; returns the archive."""
    run = new_run_dir(spark, "archive")
    _await(
        archive_streams.archive_stream(
            read_stream(spark, message_topic(spark, data_dir)), f"{run}/archive", f"{run}/checkpoint"
        )
    )
    return scan_archive(spark, f"{run}/archive")


def timed_archive(spark: SparkSession, data_dir: str, seconds: int = 1) -> DataFrame:
    """Archive with a commit every ``seconds``, drained then stopped; returns the archive."""
    run = new_run_dir(spark, "timed-archive")
    query = archive_streams.timed_archive(
        read_stream(spark, message_topic(spark, data_dir)), f"{run}/archive", f"{run}/checkpoint", seconds
    )
    query.processAllAvailable()
    query.stop()
    return scan_archive(spark, f"{run}/archive")


def _forwarded(spark: SparkSession, topic: Topic) -> DataFrame:
    return read_batch(spark, topic).select(
        header_value("source_partition").cast("int").alias("partition"),
        header_value("source_offset").cast("long").alias("offset"),
        "value",
    )


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward alert messages to an alert topic; returns the forwarded records
    with the partition and offset they came from."""
    run = new_run_dir(spark, "router")
    target = Topic.files(ALERT_TOPIC, f"{run}/alert-topic")
    _await(alert_streams.route_alerts(read_stream(spark, message_topic(spark, data_dir)), target, f"{run}/checkpoint"))
    if not path_exists(spark, target.path):
        return spark.createDataFrame([], "partition int, offset long, value string")
    return _forwarded(spark, target)


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    """All outbox rows written so far by the notifier."""
    return read_parquet_or_empty(spark, outbox, OUTBOX_SCHEMA).select(*OUTBOX_COLUMNS)


def deliver_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notify every decodable alert record into a mail pickup folder; returns the outbox."""
    run = new_run_dir(spark, "notifier")
    _await(
        alert_streams.deliver_alerts(
            read_stream(spark, alert_topic(spark, data_dir)),
            SpoolSender(f"{run}/mail-spool"),
            f"{run}/outbox",
            f"{run}/checkpoint",
            DEFAULT_FROM_ADDR,
            DEFAULT_TO_ADDR,
            DEFAULT_MAP_URL,
            quarantine=f"{run}/quarantine",
        )
    )
    return read_outbox(spark, f"{run}/outbox")


def run_all_streams(spark: SparkSession, data_dir: str, trigger_seconds: int = 1) -> DataFrame:
    """Run archive, router and notifier together until the message topic is
    drained; returns the notification outbox."""
    run = new_run_dir(spark, "pipeline")
    config = PipelineConfig(
        message_topic=message_topic(spark, data_dir),
        alert_topic=Topic.files(ALERT_TOPIC, f"{run}/alert-topic"),
        archive=f"{run}/archive",
        outbox=f"{run}/outbox",
        checkpoints=f"{run}/checkpoints",
        sender=SpoolSender(f"{run}/mail-spool"),
        from_addr=DEFAULT_FROM_ADDR,
        to_addr=DEFAULT_TO_ADDR,
        map_url=DEFAULT_MAP_URL,
        trigger_seconds=trigger_seconds,
        quarantine=f"{run}/quarantine",
    )
    ensure_folder(spark, config.alert_topic.path)
    queries = run_pipeline(spark, config)
    try:
        for query in queries:
            # Upstream first: the notifier is drained after the router has
            # committed everything it forwards.
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return read_outbox(spark, config.outbox)


def streaming_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive report kept by a streaming job over the message topic."""
    run = new_run_dir(spark, "live-report")
    _await(
        report_streams.streaming_report(
            read_stream(spark, message_topic(spark, data_dir)), f"{run}/report", f"{run}/checkpoint"
        )
    )
    return report_streams.current_report(spark, f"{run}/report")


def streaming_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running violations per plate state kept by a streaming job."""
    run = new_run_dir(spark, "state-counts")
    _await(
        report_streams.streaming_state_counts(
            read_stream(spark, message_topic(spark, data_dir)), f"{run}/changes", f"{run}/checkpoint"
        )
    )
    return report_streams.current_state_counts(spark, f"{run}/changes")


def violations_per_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per plate state in ten-minute event-time windows, kept by a streaming job."""
    run = new_run_dir(spark, "window-counts")
    _await(
        report_streams.streaming_window_counts(
            read_stream(spark, message_topic(spark, data_dir)), f"{run}/changes", f"{run}/checkpoint"
        )
    )
    return report_streams.current_window_counts(spark, f"{run}/changes")


def alerts_by_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per drone in ten-minute event-time windows, kept by a streaming job."""
    run = new_run_dir(spark, "alert-windows")
    _await(
        report_streams.streaming_alert_windows(
            read_stream(spark, message_topic(spark, data_dir)), f"{run}/changes", f"{run}/checkpoint"
        )
    )
    return report_streams.current_alert_windows(spark, f"{run}/changes")


def republish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived messages as wire JSON keyed by drone; returns the topic's records."""
    run = new_run_dir(spark, "republish")
    target = Topic.files("ArchiveReplay", f"{run}/topic")
    publish(encode_messages(load_messages(spark, data_dir), key=drone_key()), target)
    return read_batch(spark, target).select("key", "value")


def silent_drones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of more than six hours per drone, watched on the message stream; ``back_at`` is null while one lasts."""
    run = new_run_dir(spark, "silent-drones")
    _await(silence.watch_drones(read_stream(spark, message_topic(spark, data_dir)), f"{run}/changes", f"{run}/checkpoint"))
    return silence.current_silences(spark, f"{run}/changes")


def daily_tickets_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ticket per car and day, kept by a streaming job however often drones report the car."""
    run = new_run_dir(spark, "daily-tickets")
    _await(tickets.watch_tickets(read_stream(spark, message_topic(spark, data_dir)), f"{run}/changes", f"{run}/checkpoint"))
    return tickets.current_tickets(spark, f"{run}/changes")


MAIL_SCHEMA = "mail_id long, topic string, partition int, offset long, attempted_at timestamp_ntz, status string"


def unmailed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts without a mail sent within a quarter of an hour, watched on the streams of alerts and of mails."""
    run = new_run_dir(spark, "unmailed-alerts")
    log = recorded_topic(spark, "alert-mails", data_dir, "alert_mails")
    mails = spark.readStream.schema(MAIL_SCHEMA).option("pathGlobFilter", log.file_name or "*").parquet(log.path)
    _await(unmailed.watch_mails(read_stream(spark, alert_topic(spark, data_dir)), mails, f"{run}/changes", f"{run}/checkpoint"))
    return unmailed.current_unmailed(spark, f"{run}/changes")
