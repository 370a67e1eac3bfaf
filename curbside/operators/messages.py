"""Row-level operators on message tables: masking, code assignment, filters,
encoding and the bag union of feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.wire import camel_json, wire_json
from curbside.schema import MESSAGE_COLUMNS, VEHICLE_FIELDS

HEARTBEAT_CODE = -1
ALERT_CODE = 100


def is_alert(alert: Column | None = None) -> Column:
    """Any non-zero alert flag; null is not an alert."""
    a = F.col("alert") if alert is None else alert
    return a.isNotNull() & (a != 0)


def is_violation(code: Column | None = None) -> Column:
    """A violation or alert code: not null and not a heartbeat."""
    c = F.col("violation_code") if code is None else code
    return c.isNotNull() & (c != HEARTBEAT_CODE)


def is_ticketable(code: Column | None = None) -> Column:
    """A ticketable violation: not a heartbeat, not an alert code, not null."""
    c = F.col("violation_code") if code is None else code
    return c.isNotNull() & (c != HEARTBEAT_CODE) & (c != ALERT_CODE)


def mask_vehicle_fields(messages: DataFrame) -> DataFrame:
    """Blank the seven vehicle fields of heartbeats (code -1) to ``""``.

    Rows with any other code, or a null code, are unchanged.
    """
    heartbeat = F.col("violation_code") == HEARTBEAT_CODE
    return messages.select(
        *[
            F.when(heartbeat, F.lit("")).otherwise(F.col(c)).alias(c) if c in VEHICLE_FIELDS else F.col(c)
            for c in messages.columns
        ]
    )


def assign_violation_code(messages: DataFrame, detected: str = "violation_code") -> DataFrame:
    """Set the code as a drone does: 100 for an alert (flag exactly 1), else the
    detected code, else -1."""
    code = (
        F.when(F.col("alert") == 1, F.lit(ALERT_CODE))
        .otherwise(F.coalesce(F.col(detected), F.lit(HEARTBEAT_CODE)))
        .cast("int")
    )
    return messages.withColumn("violation_code", code)


def filter_alerts(messages: DataFrame) -> DataFrame:
    """Messages with any non-zero alert flag."""
    return messages.where(is_alert())


def filter_violations(messages: DataFrame) -> DataFrame:
    """Messages reporting a violation or alert code (heartbeats dropped)."""
    return messages.where(is_violation())


def filter_ticketable(messages: DataFrame) -> DataFrame:
    """Messages reporting a ticketable violation (heartbeats and code 100 dropped)."""
    return messages.where(is_ticketable())


def encode_messages(messages: DataFrame, key: Column | None = None) -> DataFrame:
    """Topic records ``(key, value)``: heartbeats masked, 17 fields as wire JSON.

    ``key`` is a column over the message (for example ``drone_key()``); by
    default records carry no key.
    """
    keyed = messages.select(
        (key if key is not None else F.lit(None)).cast("string").alias("_key"), *MESSAGE_COLUMNS
    )
    return mask_vehicle_fields(keyed).select(F.col("_key").alias("key"), wire_json().alias("value"))


def drone_key() -> Column:
    """Record key that keeps order per drone: the id as text; history (-1) and
    unknown drones get no key."""
    d = F.col("drone_id")
    return F.when(d.isNotNull() & (d != -1), d.cast("string"))


def export_camel_json(messages: DataFrame) -> DataFrame:
    """Each message as camel-case JSON in constructor order, without masking."""
    return messages.select(camel_json().alias("value"))


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Bag union of message tables by column name; nothing is deduplicated."""
    if not feeds:
        raise ValueError("merge_feeds needs at least one feed")
    aligned = [f.select(*MESSAGE_COLUMNS) for f in feeds]
    return reduce(lambda a, b: a.unionByName(b), aligned)
