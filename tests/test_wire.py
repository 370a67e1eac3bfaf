"""JSON codecs, number and time text, on hand-written payloads."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from curbside.functions.text import parse_event_time, plain_number_text
from curbside.functions.wire import decode_messages, parse_messages
from curbside.operators.messages import encode_messages, export_camel_json
from curbside.operators.tickets import issue_date, violation_hour
from curbside.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA

# A made-up violation message used as the base of the payloads below.
BASE = {
    "drone_id": 3,
    "timestamp": "2024/01/02 08:00:05",
    "battery": 79.0,
    "altitude": 2.5,
    "temperature": 22.0,
    "speed": 2.5,
    "alert": 0,
    "lat": 95.5,
    "long": 101.5,
    "violation_code": 21,
    "plateState": "NJ",
    "plateId": "AB100042",
    "plateType": "2",
    "vehicleColor": "null",
    "vehicleYear": "2011",
    "vehicleMake": "FORD",
    "vehicleBody": "VAN",
}


def payload(**changes) -> str:
    body = {**BASE, **changes}
    return json.dumps({k: v for k, v in body.items() if v is not ...})


def records(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")


def test_lenient_parse(spark, tmp_path):
    values = [
        payload(),
        payload(battery="z"),
        payload()[:40],
        "",
        None,
        "PING 7",
        payload(long=...),
        payload(extra="x", fw="v2"),
        json.dumps(
            {"droneId": 3, "violationCode": 21, **{k: v for k, v in BASE.items() if k not in ("drone_id", "violation_code")}}
        ),
        payload(plateState=" ny"),
    ]
    # Read back from files: the regression this guards against appears when
    # the parse sits on a file scan and only some fields are read.
    path = str(tmp_path / "records")
    records(spark, values).write.parquet(path)
    parsed = parse_messages(spark.read.parquet(path), keep=["offset"])
    rows = {r.offset: r for r in parsed.collect()}
    assert rows[0].vehicleColor == "null" and rows[0].battery == 79.0
    for broken in (1, 2, 3, 4, 5):
        assert all(rows[broken][c] is None for c in MESSAGE_COLUMNS), broken
    assert rows[6].long is None and rows[6].lat == 95.5
    assert rows[7].plateId == "AB100042"
    assert rows[8].drone_id is None and rows[8].violation_code is None and rows[8].plateState == "NJ"
    assert rows[9].plateState == " ny"
    pruned = parse_messages(spark.read.parquet(path), keep=["offset"]).where(F.col("offset") == 1)
    assert pruned.select("violation_code").collect()[0][0] is None


def test_strict_decode(spark):
    camel = {"droneId": 9, "violationCode": 100, "plate_state": "PA"}
    both = {**BASE, "droneId": 99}
    values = [
        payload(),
        json.dumps(
            {**{k: v for k, v in BASE.items() if k not in ("drone_id", "violation_code", "plateState")}, **camel}
        ),
        json.dumps(both),
        payload(alert=None),
        payload(alert=1.5),
        payload(plateId=7),
        payload(battery=80),
        payload(drone_id=2**40),
        payload(speed=...),
        "{not json",
        "[1, 2]",
        None,
        payload() + " junk",
        payload() + payload(),
        payload() + "}",
        payload() + "]",
        payload() + ',"x":1',
        payload() + "," + payload(),
        payload() + '],"x":[1',
        payload().replace('"', "'"),
        payload() + " \n",
    ]
    rows = decode_messages(records(spark, values), keep=["offset"]).orderBy("offset").collect()
    assert rows[0].error is None and rows[0].lat == 95.5
    assert rows[1].error is None and rows[1].drone_id == 9 and rows[1].violation_code == 100
    assert rows[1].plateState == "PA"
    assert rows[2].drone_id == 3
    assert rows[6].error is None and rows[6].battery == 80.0
    assert rows[20].error is None
    for bad in range(3, 20):
        if bad == 6:
            continue
        assert rows[bad].error, bad
        assert all(rows[bad][c] is None for c in MESSAGE_COLUMNS), bad
    assert "alert" in rows[3].error and "speed" in rows[8].error


def test_encode_round_trip(spark):
    # Made-up plates holding a quote, a backslash and non-ASCII letters.
    odd = [
        (1, "2024/01/02 08:00:05", 0.1, 1e-5, 1.0e7, 2.5, 0, 95.5, 101.25, 21,
         'N"J', "A\\B", "Ñ1", "", "0", "é", "x"),
        (2, "t", None, 1.0, 2.0, 3.0, 0, 1.0, 2.0, -1, "NY", "P", "T", "C", "Y", "M", "B"),
        (None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    messages = spark.createDataFrame(odd, MESSAGE_SCHEMA)
    encoded = encode_messages(messages)
    back = parse_messages(encoded).collect()
    assert sorted(back, key=str) == sorted(
        [
            tuple(odd[0]),
            (2, "t", None, 1.0, 2.0, 3.0, 0, 1.0, 2.0, -1, "", "", "", "", "", "", ""),
            tuple(odd[2]),
        ],
        key=str,
    )
    first = json.loads(encoded.collect()[0].value)
    assert list(first) == MESSAGE_COLUMNS


def test_camel_layout(spark):
    messages = spark.createDataFrame([tuple(BASE.values())], MESSAGE_SCHEMA)
    value = json.loads(export_camel_json(messages).collect()[0].value)
    assert list(value)[:4] == ["droneId", "alert", "timestamp", "altitude"]
    assert value["violationCode"] == 21 and value["vehicleColor"] == "null"


@pytest.mark.parametrize(
    "x,text",
    [(1.0e7, "10000000.0"), (1.5e-4, "0.00015"), (-2.5e-5, "-0.000025"), (123.456, "123.456"),
     (0.001, "0.001"), (1.0e-4, "0.0001"), (95.5, "95.5"), (1.2345678e20, "123456780000000000000.0"), (0.0, "0.0")],
)
def test_plain_number_text(spark, x, text):
    got = spark.createDataFrame([(x,)], "x double").select(plain_number_text(F.col("x"))).collect()[0][0]
    assert got == text
    assert float(got) == x


def test_event_time(spark):
    texts = ["2026/03/01 10:00:00", "2026/02/30 10:00:00", "2026/3/01 10:00:00", "-1", None, "2026/03/01 24:00:00",
             "2026/03/01 10:00:60", " 2026/03/01 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t"))).collect()]
    assert str(got[0]) == "2026-03-01 10:00:00"
    assert got[1:] == [None] * 7


def test_times_end_with_the_text(spark):
    row = spark.range(1).select(
        parse_event_time(F.lit("2026/03/01 10:00:00\n")), issue_date(F.lit("03/01/2026\n")), violation_hour(F.lit("1000A\n"))
    )
    assert tuple(row.first()) == (None, None, None)
