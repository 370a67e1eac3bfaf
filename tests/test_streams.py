"""Streaming jobs run to completion on the odd tables and compared with batch results."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from curbside.functions.wire import decode_messages, parse_messages
from curbside.plans import streams as plans
from curbside.schema import MESSAGE_COLUMNS
from curbside.sources.archive import scan_archive
from curbside.sources.topics import Topic, read_batch, read_stream
from curbside.streaming import alerts as alert_streams
from curbside.streaming import archive as archive_streams
from tests.conftest import as_bag


def _feed(spark, folder, name="drone_feed"):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _bag(df):
    return as_bag(tuple(r) for r in df.collect())


_WHOLE_NUMBERS = ("drone_id", "alert", "violation_code")
_NUMBERS = ("battery", "altitude", "temperature", "speed", "lat", "long")


def _archived(value: str | None) -> tuple:
    """The 17 fields of a payload as the archive keeps them, worked out without Spark."""
    nothing = (None,) * len(MESSAGE_COLUMNS)
    try:
        message = json.loads(value or "")
    except ValueError:
        return nothing
    if not isinstance(message, dict):
        return nothing
    for names, kinds in ((_WHOLE_NUMBERS, int), (_NUMBERS, (int, float))):
        if any(not isinstance(message[n], kinds) for n in names if message.get(n) is not None):
            return nothing
    fields = {**message, **{n: float(message[n]) for n in _NUMBERS if message.get(n) is not None}}
    return tuple(fields.get(name) for name in MESSAGE_COLUMNS)


def _archived_feed(spark, folder) -> list[dict]:
    values = _feed(spark, folder).select("value").collect()
    return [dict(zip(MESSAGE_COLUMNS, _archived(r.value))) for r in values]


def _ten_minutes(text: str | None) -> tuple | None:
    """Start and end of the ten-minute window of a message time, or None."""
    try:
        time = datetime.strptime(text or "", "%Y/%m/%d %H:%M:%S")
    except ValueError:
        return None
    start = time.replace(minute=time.minute // 10 * 10, second=0)
    return start, start + timedelta(minutes=10)


def _windows(messages: list[dict], key: str) -> list[tuple]:
    counts = Counter((_ten_minutes(m["timestamp"]), m[key]) for m in messages)
    return as_bag((*window, group, n) for (window, group), n in counts.items() if window)


def test_archive_and_windows_against_plain_python(spark, odd_dir):
    messages = _archived_feed(spark, odd_dir)
    assert _bag(plans.archive_feed(spark, odd_dir)) == as_bag(tuple(m.values()) for m in messages)
    ticketable = [m for m in messages if m["violation_code"] not in (None, -1, 100)]
    assert _bag(plans.violations_per_window_stream(spark, odd_dir)) == _windows(ticketable, "plateState")
    alerts = [m for m in messages if m["alert"]]
    assert _bag(plans.alerts_by_window_stream(spark, odd_dir)) == _windows(alerts, "drone_id")


def test_archive_keeps_every_record(spark, odd_dir):
    got = plans.archive_feed(spark, odd_dir)
    assert _bag(got) == _bag(parse_messages(_feed(spark, odd_dir)))


def test_restart_loses_and_repeats_nothing(spark, odd_dir, tmp_path):
    feed = _feed(spark, odd_dir)
    topic = Topic.files("DroneStream", str(tmp_path / "topic"))
    first, second = feed.where(F.col("partition") < 4), feed.where(F.col("partition") >= 4)
    archive, checkpoint = str(tmp_path / "archive"), str(tmp_path / "checkpoint")
    first.write.parquet(topic.path)
    archive_streams.archive_stream(read_stream(spark, topic), archive, checkpoint).awaitTermination()
    assert scan_archive(spark, archive).count() == first.count()
    second.write.mode("append").parquet(topic.path)
    archive_streams.resume_archive(read_stream(spark, topic), archive, checkpoint).awaitTermination()
    assert _bag(scan_archive(spark, archive)) == _bag(parse_messages(feed))


class RefusingSender:
    """Fails for one drone, accepts everyone else."""

    def __init__(self, refused: int):
        self.refused = refused

    def send(self, notification: dict) -> None:
        if notification["drone_id"] == self.refused:
            raise ConnectionError("mail server refused the message")


def test_failed_send_is_recorded_and_others_go_on(spark, odd_dir, tmp_path):
    alerts = _feed(spark, odd_dir, "alert_feed")
    decodable = decode_messages(alerts).where("error is null")
    refused = decodable.groupBy("drone_id").count().orderBy("drone_id").first().drone_id
    outbox = str(tmp_path / "outbox")
    topic = Topic.files("AlertStream", odd_dir, file_name="alert_feed.parquet")
    alert_streams.deliver_alerts(
        read_stream(spark, topic), RefusingSender(refused), outbox, str(tmp_path / "ckpt"),
        "a@example.org", "b@example.org", "https://maps.example.org/m",
        quarantine=str(tmp_path / "quarantine"),
    ).awaitTermination()
    rows = plans.read_outbox(spark, outbox).collect()
    assert sorted(r.drone_id for r in rows) == sorted(r.drone_id for r in decodable.collect())
    for r in rows:
        if r.drone_id == refused:
            assert r.status == "failed" and "refused" in r.error
        else:
            assert r.status == "sent" and r.error is None
        assert r.html.startswith("<html><body><img width='600' src='https://maps.example.org/m?center=")
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantined.count() == alerts.count() - len(rows)


def test_router_forwards_payload_unchanged(spark, odd_dir):
    routed = plans.route_alerts(spark, odd_dir)
    decoded = decode_messages(_feed(spark, odd_dir), keep=["partition", "offset", "value"])
    want = decoded.where("error is null and alert = 1").select("partition", "offset", "value")
    assert _bag(routed) == _bag(want)


def test_pipeline_ends_in_outbox(spark, odd_dir):
    outbox = plans.run_all_streams(spark, odd_dir)
    decoded = decode_messages(_feed(spark, odd_dir)).where("error is null and alert = 1")
    assert sorted(r.drone_id for r in outbox.collect()) == sorted(r.drone_id for r in decoded.collect())


def test_republish_keys_by_drone(spark, small_dir):
    records = plans.republish_archive(spark, small_dir)
    messages = spark.read.parquet(f"{small_dir}/message_archive.parquet")
    assert records.count() == messages.count()
    parsed = parse_messages(records, keep=["key"])
    bad_keys = parsed.where(
        ~(((F.col("drone_id").isNull() | (F.col("drone_id") == -1)) & F.col("key").isNull())
          | (F.col("key") == F.col("drone_id").cast("string")))
    )
    assert bad_keys.count() == 0
    assert read_batch(spark, Topic.files("x", small_dir, file_name="drone_feed.parquet")).count() > 0


def test_stream_jobs_read_folder_tables(spark, odd_dir, tmp_path):
    data = tmp_path / "data"
    feed = _feed(spark, odd_dir)
    feed.repartition(3).write.parquet(str(data / "drone_feed.parquet"))
    _feed(spark, odd_dir, "alert_feed").repartition(2).write.parquet(str(data / "alert_feed.parquet"))
    assert _bag(plans.archive_feed(spark, str(data))) == _bag(parse_messages(feed))
    decodable = decode_messages(_feed(spark, odd_dir, "alert_feed")).where("error is null").count()
    assert plans.deliver_alerts(spark, str(data)).count() == decodable


def test_timed_archive_commits_per_interval(spark, odd_dir, tmp_path):
    feed = _feed(spark, odd_dir)
    first, second = feed.where(F.col("partition") < 4), feed.where(F.col("partition") >= 4)
    topic = Topic.files("DroneStream", str(tmp_path / "topic"))
    first.write.parquet(topic.path)
    archive = str(tmp_path / "archive")
    query = archive_streams.timed_archive(read_stream(spark, topic), archive, str(tmp_path / "ckpt"), seconds=1)
    try:
        query.processAllAvailable()
        second.write.mode("append").parquet(topic.path)
        query.processAllAvailable()
        batches = {p["batchId"] for p in query.recentProgress if p["numInputRows"] > 0}
    finally:
        query.stop()
    assert len(batches) >= 2
    assert _bag(scan_archive(spark, archive)) == _bag(parse_messages(feed))
