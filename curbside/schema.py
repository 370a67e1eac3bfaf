"""Data layouts shared by batch and streaming jobs.

A *message* is the flat 17-field record a drone (or the ticket backfill)
publishes. Its field names and order are the wire order, which is also the
archive's column order. A *topic record* is what a stream source hands over:
a key, a JSON payload and the record's position in its topic.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 message fields in wire (and archive) order.
MESSAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("drone_id", T.IntegerType()),
    ("timestamp", T.StringType()),
    ("battery", T.DoubleType()),
    ("altitude", T.DoubleType()),
    ("temperature", T.DoubleType()),
    ("speed", T.DoubleType()),
    ("alert", T.IntegerType()),
    ("lat", T.DoubleType()),
    ("long", T.DoubleType()),
    ("violation_code", T.IntegerType()),
    ("plateState", T.StringType()),
    ("plateId", T.StringType()),
    ("plateType", T.StringType()),
    ("vehicleColor", T.StringType()),
    ("vehicleYear", T.StringType()),
    ("vehicleMake", T.StringType()),
    ("vehicleBody", T.StringType()),
]

MESSAGE_COLUMNS: list[str] = [name for name, _ in MESSAGE_FIELDS]

MESSAGE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MESSAGE_FIELDS])

# Fields blanked on heartbeats: the plate and vehicle description.
VEHICLE_FIELDS: list[str] = [
    "plateState",
    "plateId",
    "plateType",
    "vehicleColor",
    "vehicleYear",
    "vehicleMake",
    "vehicleBody",
]

# Second accepted spelling of a field in strictly decoded payloads: the
# camel-case names of the in-memory layout and snake-case vehicle names.
ALTERNATE_SPELLINGS: dict[str, str] = {
    "drone_id": "droneId",
    "violation_code": "violationCode",
    "plateState": "plate_state",
    "plateId": "plate_id",
    "plateType": "plate_type",
    "vehicleColor": "vehicle_color",
    "vehicleYear": "vehicle_year",
    "vehicleMake": "vehicle_make",
    "vehicleBody": "vehicle_body",
}

# Key order of the camel-case (in-memory constructor) JSON layout, as
# (output key, message column) pairs.
CAMEL_LAYOUT: list[tuple[str, str]] = [
    ("droneId", "drone_id"),
    ("alert", "alert"),
    ("timestamp", "timestamp"),
    ("altitude", "altitude"),
    ("lat", "lat"),
    ("long", "long"),
    ("speed", "speed"),
    ("temperature", "temperature"),
    ("battery", "battery"),
    ("violationCode", "violation_code"),
    ("plateState", "plateState"),
    ("plateId", "plateId"),
    ("plateType", "plateType"),
    ("vehicleColor", "vehicleColor"),
    ("vehicleYear", "vehicleYear"),
    ("vehicleMake", "vehicleMake"),
    ("vehicleBody", "vehicleBody"),
]

# A topic record as read from a stream source. Kafka's binary key and value
# are cast to text and its record timestamp becomes ``ingest_ts``; headers
# carry provenance of forwarded records.
HEADER_TYPE = T.ArrayType(
    T.StructType(
        [T.StructField("key", T.StringType(), True), T.StructField("value", T.BinaryType(), True)]
    )
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("ingest_ts", T.TimestampNTZType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("headers", HEADER_TYPE, True),
    ]
)

RECORD_COLUMNS: list[str] = ["offset", "partition", "ingest_ts", "key", "value", "topic"]

# Columns of a ticket export, snake-cased CSV header names in export order.
TICKET_COLUMNS: list[str] = [
    "summons_number",
    "plate_id",
    "registration_state",
    "plate_type",
    "issue_date",
    "violation_code",
    "vehicle_body_type",
    "vehicle_make",
    "issuing_agency",
    "street_code1",
    "street_code2",
    "street_code3",
    "vehicle_expiration_date",
    "violation_location",
    "violation_precinct",
    "issuer_precinct",
    "issuer_code",
    "issuer_command",
    "issuer_squad",
    "violation_time",
    "time_first_observed",
    "violation_county",
    "violation_in_front_of_or_opposite",
    "house_number",
    "street_name",
    "intersecting_street",
    "date_first_observed",
    "law_section",
    "sub_division",
    "violation_legal_code",
    "days_parking_in_effect",
    "from_hours_in_effect",
    "to_hours_in_effect",
    "vehicle_color",
    "unregistered_vehicle",
    "vehicle_year",
    "meter_number",
    "feet_from_curb",
    "violation_post_code",
    "violation_description",
]

# Ticket column feeding each vehicle field of a backfilled message, by name.
TICKET_TO_MESSAGE: dict[str, str] = {
    "plateState": "registration_state",
    "plateId": "plate_id",
    "plateType": "plate_type",
    "vehicleColor": "vehicle_color",
    "vehicleYear": "vehicle_year",
    "vehicleMake": "vehicle_make",
    "vehicleBody": "vehicle_body_type",
}

# Outbox row written for every notification attempt.
OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("drone_id", T.IntegerType(), True),
        T.StructField("from_addr", T.StringType(), True),
        T.StructField("to_addr", T.StringType(), True),
        T.StructField("subject", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("html", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

OUTBOX_COLUMNS: list[str] = [f.name for f in OUTBOX_SCHEMA.fields]
