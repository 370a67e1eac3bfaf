"""Silent drones, unmailed alerts and tickets, watched on streams that are stopped and go on, with late records."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from curbside.plans import streams as plans
from curbside.functions.wire import parse_messages
from curbside.sources.topics import Topic, read_stream
from curbside.streaming import silence, tickets, unmailed
from tests.conftest import as_bag


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sign_of_life(value):
    """Drone and time of a payload, worked out without Spark."""
    try:
        message = json.loads(value or "")
        assert isinstance(message, dict)
        drone = message["drone_id"] if "drone_id" in message else message["droneId"]
        assert type(drone) is int and drone != -1 and re.fullmatch(r"\d{4}/\d\d/\d\d \d\d:\d\d:\d\d", message["timestamp"])
        return drone, datetime.strptime(message["timestamp"], "%Y/%m/%d %H:%M:%S")
    except (ValueError, KeyError, AssertionError, TypeError):
        return None


def plain_silences(values, minutes):
    seen = defaultdict(set)
    for drone, at in filter(None, map(sign_of_life, values)):
        seen[drone].add(at)
    latest, limit = max(max(times) for times in seen.values()), timedelta(minutes=minutes)
    for drone, times in seen.items():
        for at, back in zip(sorted(times), [*sorted(times)[1:], None]):
            if (back or latest) - at > limit:
                yield drone, at, back


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_silent_drones(spark, folder, request):
    folder = request.getfixturevalue(folder)
    values = [r.value for r in table(spark, folder, "drone_feed").select("value").collect()]
    assert as_bag(tuple(r) for r in plans.silent_drones(spark, folder).collect()) == as_bag(plain_silences(values, 360))


def payload(drone, minute, **others):
    return json.dumps({"drone_id": drone, "timestamp": f"{datetime(2026, 3, 1) + timedelta(minutes=minute):%Y/%m/%d %H:%M:%S}", **others})


def test_silences_while_messages_arrive(spark, tmp_path):
    topic, changes = Topic.files("DroneStream", str(tmp_path / "topic")), str(tmp_path / "changes")
    arrived = []

    def arrive(*values):
        # Each call is a job of its own that goes on from the checkpoint.
        arrived.extend(values)
        rows = spark.createDataFrame([(v,) for v in values], "value string")
        rows.write.mode("append").parquet(topic.path)
        silence.watch_drones(read_stream(spark, topic), changes, str(tmp_path / "checkpoint"), minutes=60).awaitTermination()
        found = as_bag(tuple(r) for r in silence.current_silences(spark, changes, 60).collect())
        assert found == as_bag(plain_silences(arrived, 60))
        return [(r[0], r[2] is None) for r in found]

    assert arrive(payload(1, 0), payload(2, 60)) == []
    assert arrive(payload(2, 61)) == [(1, True)]
    assert arrive(payload(1, 300)) == [(1, False), (2, True)]
    assert arrive(payload(1, 150), payload(1, 150)) == [(1, False), (1, False), (2, True)]
    assert arrive(payload(1, 60), payload(1, 100), payload(1, 210), payload(1, 270, battery="z")) == [(2, True)]
    # Made-up broken payloads: none is a sign of life.
    broken = ["{", "", None, "[1]", payload(-1, 900), payload(3, 900) + "x", payload(3.0, 900), payload(None, 900, droneId=3), payload(3, 900).replace("/", "-")]
    broken += [payload(3, 900) + "," + payload(4, 900), payload(3, 900) + ',"x":1', "[" + payload(3, 900) + "]", payload(3, 900)[:-2] + '\\n"}']
    assert arrive(*broken) == [(2, True)]
    assert arrive(payload("x", 900).replace("drone_id", "other").replace("{", '{"droneId": 4, ')) == [(1, True), (2, True)]


def plain_unmailed(alerts, mails, minutes):
    sent = defaultdict(list)
    for m in mails:
        if m.status == "sent":
            sent[m.topic, m.partition, m.offset].append(m.attempted_at)
    for a in {tuple(a) for a in alerts}:
        if not any(at <= a[3] + timedelta(minutes=minutes) for at in sent[a[:3]]):
            yield a


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_unmailed_alerts(spark, folder, request):
    folder = request.getfixturevalue(folder)
    alerts = table(spark, folder, "alert_feed").select("topic", "partition", "offset", "ingest_ts", "value").collect()
    expected = plain_unmailed(alerts, table(spark, folder, "alert_mails").collect(), 15)
    assert as_bag(tuple(r) for r in plans.unmailed_alerts(spark, folder).collect()) == as_bag(expected)


def test_mails_that_are_logged_late(spark, odd_dir, tmp_path):
    alerts, mails = table(spark, odd_dir, "alert_feed"), table(spark, odd_dir, "alert_mails")
    topic = Topic.files("AlertStream", str(tmp_path / "alerts"))
    changes, log = str(tmp_path / "changes"), str(tmp_path / "mails")
    for part in range(3):
        # Mails of the first part arrive before their alerts, those of the last part after them.
        alerts.where(F.pmod("offset", F.lit(3)) == part).write.mode("append").parquet(topic.path)
        mails.where(F.pmod("offset", F.lit(3)) == (part + 1) % 3).write.mode("append").parquet(log)
        stream = spark.readStream.schema(plans.MAIL_SCHEMA).parquet(log)
        unmailed.watch_mails(read_stream(spark, topic), stream, changes, str(tmp_path / "checkpoint")).awaitTermination()
        seen = alerts.where(F.pmod("offset", F.lit(3)) <= part).select("topic", "partition", "offset", "ingest_ts", "value").collect()
        expected = plain_unmailed(seen, spark.read.parquet(log).collect(), 15)
        assert as_bag(tuple(r) for r in unmailed.current_unmailed(spark, changes).collect()) == as_bag(expected)


def plain_tickets(messages):
    """First and last message per car and day of parsed messages."""
    cars = defaultdict(list)
    for m in messages:
        time = re.fullmatch(r"\d{4}/\d\d/\d\d \d\d:\d\d:\d\d", m.timestamp or "")
        if time and m.drone_id not in (None, -1) and m.violation_code not in (None, -1, 100) and m.plateId and m.plateState is not None:
            at = datetime.strptime(m.timestamp, "%Y/%m/%d %H:%M:%S")
            order = (at, m.drone_id, m.violation_code, *[(v is not None, v or 0.0) for v in (m.lat, m.long)])
            cars[m.plateState, m.plateId, at.date()].append((order, at, m.drone_id, m.violation_code, m.lat, m.long))
    for car, found in cars.items():
        yield *car, *min(found)[1:], max(f[1] for f in found)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_daily_tickets(spark, folder, request):
    folder = request.getfixturevalue(folder)
    expected = list(plain_tickets(parse_messages(table(spark, folder, "drone_feed")).collect()))
    assert as_bag(tuple(r) for r in plans.daily_tickets_stream(spark, folder).collect()) == as_bag(expected) and expected


def test_tickets_while_messages_arrive(spark, tmp_path):
    topic, changes = Topic.files("DroneStream", str(tmp_path / "topic")), str(tmp_path / "changes")

    def found(drone, minute, code=5, plate="A 1", state="NY"):
        return payload(drone, minute, violation_code=code, plateState=state, plateId=plate, lat=1.0)

    def arrive(*values):
        # Each call is a job of its own that goes on from the checkpoint.
        spark.createDataFrame([(v,) for v in values], "value string").write.mode("append").parquet(topic.path)
        tickets.watch_tickets(read_stream(spark, topic), changes, str(tmp_path / "checkpoint")).awaitTermination()
        rows = tickets.current_tickets(spark, changes).collect()
        return sorted((r.plate_state, r.day.day, r.first_at.hour, r.drone_id, r.violation_code, r.last_at.hour) for r in rows)

    assert arrive(found(2, 300), found(1, 360, 7)) == [("NY", 1, 5, 2, 5, 6)]
    # Late, repeated and simultaneous messages.
    assert arrive(found(9, 240, 8), found(3, 240), found(3, 240), found(2, 300)) == [("NY", 1, 4, 3, 5, 6)]
    assert arrive(found(1, 1440), found(1, 1500, state="NJ")) == [("NJ", 2, 1, 1, 5, 1), ("NY", 1, 4, 3, 5, 6), ("NY", 2, 0, 1, 5, 0)]
    ignored = [found(-1, 0), found(1, 0, 100), found(1, 0, -1), found(1, 0, plate=""), found(1, 0, state=None), found(1, 0).replace("2026/", "2026-"), "{"]
    assert len(arrive(*ignored)) == 3
