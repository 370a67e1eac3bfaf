"""The deployed system: archive, alert router and notifier on one message topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbside.sources.topics import Topic, read_stream
from curbside.streaming.alerts import deliver_alerts, route_alerts
from curbside.streaming.archive import archive_stream


@dataclass(frozen=True)
class PipelineConfig:
    """Where each part of the system reads and writes."""

    message_topic: Topic
    alert_topic: Topic
    archive: str
    outbox: str
    checkpoints: str
    sender: object
    from_addr: str
    to_addr: str
    map_url: str
    trigger_seconds: int = 10
    quarantine: str | None = None


def run_pipeline(spark: SparkSession, config: PipelineConfig) -> list[StreamingQuery]:
    """Start the three streaming queries, each with its own checkpoint.

    The archive and the router both read every message record; the notifier
    reads only the router's alert topic. Returns [archive, router, notifier].
    """
    trigger = {"processingTime": f"{config.trigger_seconds} seconds"}
    archive = archive_stream(
        read_stream(spark, config.message_topic), config.archive, f"{config.checkpoints}/archive", trigger
    )
    router = route_alerts(
        read_stream(spark, config.message_topic), config.alert_topic, f"{config.checkpoints}/router", trigger
    )
    notifier = deliver_alerts(
        read_stream(spark, config.alert_topic),
        config.sender,
        config.outbox,
        f"{config.checkpoints}/notifier",
        config.from_addr,
        config.to_addr,
        config.map_url,
        quarantine=config.quarantine,
        trigger=trigger,
    )
    return [archive, router, notifier]
