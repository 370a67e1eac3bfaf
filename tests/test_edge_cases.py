"""Hand-built messages for the rules that are easy to get wrong."""

from __future__ import annotations

import json

from curbside.operators import analytics
from curbside.operators.alerts import routed_alerts
from curbside.operators.messages import (
    encode_messages,
    export_camel_json,
    filter_ticketable,
    filter_violations,
    mask_vehicle_fields,
)
from curbside.schema import MESSAGE_SCHEMA

# Made-up messages: (drone, alert, code, state) with fixed telemetry and vehicle fields.
def _message(drone, alert, code, state="NY", plate="AB1"):
    return (drone, "2026/03/01 10:00:00", 50.0, 3.0, 22.0, 4.0, alert, 95.5, 101.25, code,
            state, plate, "1", "BK", "2011", "FORD", "VAN")


def _messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_alert_two_is_counted_but_not_routed(spark):
    df = _messages(spark, [_message(1, 2, 100), _message(2, 1, 100), _message(3, 0, 5)])
    assert analytics.count_alerts(df).first().n_alerts == 2
    records = encode_messages(df).selectExpr("0 as partition", "0L as offset", "'DroneStream' as topic", "key", "value")
    routed = [json.loads(r.value)["drone_id"] for r in routed_alerts(records).collect()]
    assert routed == [2]


def test_code_zero_and_code_hundred(spark):
    df = _messages(spark, [_message(1, 0, 0), _message(2, 0, 100), _message(3, 0, -1), _message(4, 0, None)])
    assert sorted(r.drone_id for r in filter_violations(df).collect()) == [1, 2]
    assert [r.drone_id for r in filter_ticketable(df).collect()] == [1]


def test_heartbeat_vehicle_fields(spark):
    df = _messages(spark, [_message(1, 0, -1), _message(2, 0, None)])
    masked = {r.drone_id: r for r in mask_vehicle_fields(df).collect()}
    assert masked[1].plateId == "" and masked[1].vehicleBody == ""
    assert masked[2].plateId == "AB1"
    wire = {json.loads(r.value)["drone_id"]: json.loads(r.value) for r in encode_messages(df).collect()}
    assert wire[1]["plateState"] == "" and wire[2]["violation_code"] is None
    camel = [json.loads(r.value) for r in export_camel_json(df).collect()]
    assert {c["droneId"]: c["plateId"] for c in camel} == {1: "AB1", 2: "AB1"}


def test_ties_at_the_cut(spark):
    rows = [_message(i, 0, 5, state) for i, state in enumerate(["NJ", "NY", "PA", None, "CT"])]
    rows += [_message(9, 0, 5, "NY"), _message(9, 0, 5, None)]
    top = analytics.top_states(_messages(spark, rows), k=3).collect()
    # NY and null have 2 each (NY first, null last); then the lowest of the single states.
    assert [(r.rank, r.plateState, r.n_violations) for r in top] == [(1, "NY", 2), (2, None, 2), (3, "CT", 1)]
    tied = [_message(4, 0, 7), _message(2, 0, 7), _message(None, 0, 7)]
    drones = analytics.top_drone(_messages(spark, tied)).collect()
    assert (drones[0].drone_id, drones[0].n_violations) == (2, 1)


def test_multiline_alert_with_extra_key_is_forwarded_unchanged(spark):
    payload = (
        '{\n    "drone_id" : 7,\n    "timestamp" : "2026/03/01 10:00:00",\n    "battery" : 41.0,\n'
        '    "altitude" : 4.0,\n    "temperature" : 27.5,\n    "speed" : 3,\n    "alert" : 1,\n'
        '    "lat" : 104.0,\n    "long" : 92.75,\n    "violation_code" : 100,\n    "plateState" : "NY",\n'
        '    "plateId" : "AB\\"7", "plateType" : "0", "vehicleColor" : "null", "vehicleYear" : "1999",\n'
        '    "vehicleMake" : "JEEP", "vehicleBody" : "SUV", "fw" : "v2.6.11"\n    }'
    )
    records = spark.createDataFrame(
        [(3, 17, "DroneStream", "7", payload)], "partition int, offset long, topic string, key string, value string"
    )
    routed = routed_alerts(records).collect()
    assert len(routed) == 1 and routed[0].value == payload and routed[0].key == "7"
    headers = {h.key: bytes(h.value).decode() for h in routed[0].headers}
    assert headers == {"source_topic": "DroneStream", "source_partition": "3", "source_offset": "17"}


def test_router_prefilter_keeps_exact_semantics(spark):
    base = json.loads(encode_messages(_messages(spark, [_message(7, 0, 100)])).first().value)
    body = json.dumps({k: v for k, v in base.items() if k != "alert"})[1:-1]
    payloads = {
        "compact": '{"alert":1,' + body + "}",
        "spaced": '{"alert" :\n 1 ,' + body + "}",
        "ten": '{"alert":10,' + body + "}",
        "float": '{"alert":1.0,' + body + "}",
        # Made-up payload: the key written with a JSON unicode escape.
        "escaped": '{"\\u0061lert":1,' + body + "}",
        "in_text": '{"alert":0,' + body.replace('"plateId": "AB1"', '"plateId": "\\"alert\\":1"') + "}",
    }
    records = spark.createDataFrame(
        [(i, "DroneStream", name, p) for i, (name, p) in enumerate(payloads.items())],
        "offset long, topic string, key string, value string",
    ).selectExpr("0 as partition", "*")
    routed = sorted(r.key for r in routed_alerts(records).collect())
    assert routed == ["compact", "escaped", "spaced"]
