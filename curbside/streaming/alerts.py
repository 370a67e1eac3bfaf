"""The alert router and the notifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.wire import decode_messages
from curbside.operators.alerts import render_notifications, routed_alerts, send_notifications
from curbside.sources.topics import Topic, publish_stream


def route_alerts(
    records: DataFrame,
    alert_topic: Topic,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Forward each message whose strict decode shows alert exactly 1 to
    ``alert_topic``, payload unchanged. A publish error fails the query."""
    return publish_stream(routed_alerts(records), alert_topic, checkpoint, trigger, query_name)


def deliver_alerts(
    alert_records: DataFrame,
    sender,
    outbox: str,
    checkpoint: str,
    from_addr: str,
    to_addr: str,
    map_url: str,
    quarantine: str | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Send one notification per decodable alert record and write an outbox row
    per attempt, ``status`` "sent" or "failed" with the error.

    Each micro-batch rewrites its own outbox folder ``batch_id=<id>``, so a
    batch replayed after a failure replaces its rows instead of adding
    copies. Records that fail strict decoding go to ``quarantine`` when given.
    Delivery is at least once: a replayed batch sends again.
    """
    decoded = decode_messages(alert_records, keep=["topic", "partition", "offset", "key", "value"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Two writes read the batch; keep it so the records are read and
        # decoded once (lost blocks are recomputed from the batch's offsets).
        batch.persist()
        try:
            good = batch.where(F.col("error").isNull())
            notes = render_notifications(good, from_addr, to_addr, map_url)
            send_notifications(notes, sender, str(batch_id)).write.mode("overwrite").parquet(f"{outbox}/batch_id={batch_id}")
            if quarantine:
                bad = batch.where(F.col("error").isNotNull()).select(
                    "topic", "partition", "offset", "key", "value", "error"
                )
                bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = (
        decoded.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
