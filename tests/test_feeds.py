"""Feed audits against brute-force computations in pandas over the odd tables."""

from __future__ import annotations

import json

import pytest

from curbside.operators import alerts


def _feed(spark, folder):
    return spark.read.parquet(f"{folder}/drone_feed.parquet")


def _pandas_feed(folder):
    import pandas as pd

    return pd.read_parquet(f"{folder}/drone_feed.parquet")


def _strictly_decodes(value):
    if value is None:
        return False
    try:
        obj = json.loads(value)
    except ValueError:
        return False
    if not isinstance(obj, dict):
        return False
    spec = {
        "drone_id": ("droneId", int), "timestamp": (None, str), "battery": (None, float),
        "altitude": (None, float), "temperature": (None, float), "speed": (None, float),
        "alert": (None, int), "lat": (None, float), "long": (None, float),
        "violation_code": ("violationCode", int), "plateState": ("plate_state", str),
        "plateId": ("plate_id", str), "plateType": ("plate_type", str),
        "vehicleColor": ("vehicle_color", str), "vehicleYear": ("vehicle_year", str),
        "vehicleMake": ("vehicle_make", str), "vehicleBody": ("vehicle_body", str),
    }
    for name, (alt, kind) in spec.items():
        key = name if name in obj else alt
        if key is None or key not in obj or obj[key] is None:
            return False
        v = obj[key]
        if isinstance(v, bool):
            return False
        if kind is int and not (isinstance(v, int) and -(2**31) <= v < 2**31):
            return False
        if kind is float and not isinstance(v, (int, float)):
            return False
        if kind is str and not isinstance(v, str):
            return False
    return True


def test_message_log_lines(spark):
    # A made-up alert message with a value that Spark prints in exponent form.
    value = json.dumps({
        "drone_id": 7, "timestamp": "2026/03/01 10:00:00", "battery": 1.0, "altitude": 2.0,
        "temperature": 20.0, "speed": 3.0, "alert": 1, "lat": 95.25, "long": 0.0001,
        "violation_code": 100, "plateState": "NY", "plateId": "AB1", "plateType": "0",
        "vehicleColor": "BK", "vehicleYear": "1999", "vehicleMake": "JEEP", "vehicleBody": "SUV",
    })
    df = spark.createDataFrame([(0, 5, value), (0, 6, "{broken")], "partition int, offset long, value string")
    lines = [(r.line_no, r.line) for r in alerts.message_log(df).orderBy("line_no").collect()]
    assert lines == [
        (1, "New message received from drone number 7"),
        (2, "> 7: 📍 - lat:95.25, long:0.0001"),
        (3, "> 7: ❗ - Violation Code :100"),
        (4, "> 7: Alert!"),
        (5, "---"),
    ]
    three = [r.line for r in alerts.alert_log(df).orderBy("line_no").collect()]
    assert three[0] == "Alert received from drone number 7" and len(three) == 3
