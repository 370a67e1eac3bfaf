"""Sources and sinks: topic records, ticket CSV backfill, committed archive reads, senders."""

from __future__ import annotations

import os
import pickle
import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from curbside.functions.wire import decode_messages
from curbside.operators.alerts import render_notifications
from curbside.operators.tickets import project_tickets, tickets_to_messages
from curbside.schema import MESSAGE_SCHEMA, RECORD_SCHEMA
from curbside.sources.archive import scan_archive
from curbside.sources.senders import SmtpSender, SpoolSender, build_email
from curbside.sources.tickets import scan_tickets
from curbside.sources.topics import Topic, _from_kafka, publish, read_batch, read_stream
from curbside.streaming.backfill import backfill_tickets, history_to_archive

HEADER = (
    "summons_number,plate_id,registration_state,plate_type,violation_code,vehicle_body_type,"
    "vehicle_make,vehicle_color,vehicle_year,street_name\n"
)


def _write_csv(folder, body: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "tickets.csv"), "w", encoding="utf-8") as handle:
        handle.write(HEADER + body)
    return str(folder)


# Made-up tickets: a quoted comma and quote, leading zeros, the text "null",
# an empty code and empty cells, and a zero-padded code.
TICKETS = (
    '1000000001,007,NY,PAS,07,SDN,FORD,null,0,"BROADWAY, N"\n'
    '1000000002,"A""B",NJ,COM,,VAN,,BK,2011,  main st  \n'
    '1000000003,XY1, ny,PAS,38,SUBN,ÑISSAN,,2019,\n'
)


def test_scan_tickets_keeps_text(spark, tmp_path):
    df = scan_tickets(spark, _write_csv(tmp_path / "csv", TICKETS))
    rows = {r.summons_number: r for r in df.collect()}
    assert rows["1000000001"].plate_id == "007" and rows["1000000001"].street_name == "BROADWAY, N"
    assert rows["1000000002"].plate_id == 'A"B' and rows["1000000002"].violation_code is None
    assert rows["1000000002"].street_name == "  main st  "
    assert rows["1000000003"].registration_state == " ny"


def test_backfill_and_archive(spark, tmp_path):
    csv = _write_csv(tmp_path / "csv", TICKETS)
    topic = Topic.files("DroneStream", str(tmp_path / "topic"))
    query = history_to_archive(spark, csv, topic, str(tmp_path / "archive"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    archived = {r.plateId or "hb": r for r in scan_archive(spark, str(tmp_path / "archive")).collect()}
    first = archived["007"]
    assert (first.drone_id, first.violation_code, first.vehicleColor, first.vehicleYear) == (-1, 7, "null", "0")
    assert archived["hb"].violation_code == -1 and archived["hb"].plateState == ""
    assert archived["XY1"].plateState == " ny" and archived["XY1"].vehicleMake == "ÑISSAN"
    decoded = decode_messages(read_batch(spark, topic)).where("error is null")
    assert decoded.count() == 3


def test_backfill_fails_on_bad_code(spark, tmp_path):
    csv = _write_csv(tmp_path / "csv", "1000000009,AB1,NY,PAS,x7,SDN,FORD,BK,2011,ELM ST\n")
    with pytest.raises(PySparkException):
        backfill_tickets(spark, csv, Topic.files("DroneStream", str(tmp_path / "topic")))


def test_archive_reader_ignores_uncommitted_files(spark, tmp_path, small_dir):
    messages = spark.read.parquet(f"{small_dir}/message_archive.parquet")
    staging, archive = str(tmp_path / "staging"), str(tmp_path / "archive")
    messages.repartition(3).write.parquet(staging)
    (
        spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(staging)
        .writeStream.format("parquet").option("path", archive)
        .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start()
        .awaitTermination()
    )
    stray_dir = str(tmp_path / "stray")
    messages.limit(3).coalesce(1).write.parquet(stray_dir)
    stray = [f for f in os.listdir(stray_dir) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(stray_dir, stray), os.path.join(archive, "part-stray.parquet"))
    assert scan_archive(spark, archive).count() == messages.count()
    assert spark.read.parquet(f"{archive}/*.parquet").count() == messages.count() + 3


def test_kafka_records_map_to_topic_records(spark):
    raw = spark.createDataFrame(
        [(b"7", b'{"a":1}', "DroneStream", 2, 41, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    ).withColumn("timestamp", F.lit("2026-03-01 10:00:00.5").cast("timestamp")).withColumn(
        "headers", F.lit(None).cast(RECORD_SCHEMA["headers"].dataType)
    )
    row = _from_kafka(raw).collect()[0]
    assert (row.key, row.value, row.partition, row.offset) == ("7", '{"a":1}', 2, 41)
    assert str(row.ingest_ts) == "2026-03-01 10:00:00.500000"
    topic = Topic.kafka("DroneStream", "broker:9092", **{"security.protocol": "SSL"})
    assert topic._kafka_common() == {"kafka.bootstrap.servers": "broker:9092", "kafka.security.protocol": "SSL"}


def test_file_topic_round_trip_and_pacing_guard(spark, tmp_path):
    topic = Topic.files("T", str(tmp_path / "t"), records_per_file=10)
    publish(spark.createDataFrame([(str(i), f"v{i}") for i in range(25)], "key string, value string"), topic)
    back = read_batch(spark, topic)
    assert back.count() == 25 and back.where("topic = 'T'").count() == 25
    with pytest.raises(ValueError):
        read_stream(spark, topic, max_records_per_batch=5)


def test_senders(tmp_path):
    # Made-up addresses for the test.
    note = {"from_addr": "a@example.org", "to_addr": "b@example.org", "subject": "Alert",
            "text": "This is an alert!\n", "html": "<html></html>", "drone_id": 1}
    mail = build_email(note)
    assert mail["Subject"] == "Alert" and mail.is_multipart()
    spool = SpoolSender(str(tmp_path / "spool"))
    # Equal notifications are mails of their own; a repeated delivery replaces its mail.
    for message_id in ("0-0-1", "0-0-2", "0-0-2"):
        spool.send({**note, "message_id": message_id})
    assert sorted(os.listdir(tmp_path / "spool")) == ["0-0-1.eml", "0-0-2.eml"]
    with pytest.raises(Exception):
        SpoolSender(f"nosuch://{tmp_path}/other").send(note)
    assert os.listdir(tmp_path) == ["spool"]
    smtp = SmtpSender("smtp.example.org")
    smtp._client = object()
    assert pickle.loads(pickle.dumps(smtp))._client is None


def test_kafka_options():
    topic = Topic.kafka("t", "broker:9092", minPartitions="64", groupIdPrefix="desk", **{"security.protocol": "SSL"})
    assert topic._kafka_common() == {
        "kafka.bootstrap.servers": "broker:9092",
        "minPartitions": "64",
        "groupIdPrefix": "desk",
        "kafka.security.protocol": "SSL",
    }


def test_export_headers(spark):
    header = ["Violation Code", "Plate ID", "Registration State ", "Plate Type", "Vehicle Body Type", "Vehicle Make",
              "Vehicle Color", "Vehicle Year"]
    # A made-up ticket.
    tickets = spark.createDataFrame([("21", "AB1", "NY", "PAS", "SUBN", "FORD", "RED", "2010")], header)
    message = tickets_to_messages(tickets).first()
    assert (message.violation_code, message.plateId, message.plateState, message.vehicleColor) == (21, "AB1", "NY", "RED")
    with pytest.raises(ValueError, match="plate_id"):
        project_tickets(tickets.withColumn("plate_id", tickets["`Plate ID`"]))


def test_notification_without_position(spark):
    alert = spark.createDataFrame([(1, None, 2.0)], "drone_id int, lat double, long double")
    assert "unknown" in render_notifications(alert, "a@example.org", "b@example.org", "https://maps.example.org").first().html
