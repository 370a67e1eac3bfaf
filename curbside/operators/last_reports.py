"""What a drone last reported before a given moment: an as-of join without comparing pairs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.text import parse_event_time

REPORTED = ["battery", "altitude", "speed", "lat", "long"]
_END_OF_TIME = datetime(9999, 12, 31)


def _report() -> Column:
    """A report that compares as smaller the later it is.

    Among reports of one second, the lowest values win in order of the columns; NaN comes after all numbers and
    null after NaN.
    """
    before_end = F.lit(_END_OF_TIME).cast("timestamp_ntz") - F.col("at")
    ranks = [F.struct(F.col(c).isNull(), F.col(c)).alias(f"{c}_rank") for c in REPORTED]
    return F.struct(before_end.alias("age"), *ranks, F.col("at").alias("reported_at"), *REPORTED)


def drone_state_at_alert(outbox: DataFrame, messages: DataFrame) -> DataFrame:
    """For every alert in the outbox, the drone's last message at or before it.

    Returns ``notification_id``, ``drone_id``, ``alert_at``, ``reported_at`` and ``REPORTED``, all null without an earlier message. Rows without a
    drone or a valid time are left out. Alerts and messages of a drone are sorted together hour by hour, and the last report
    of each hour is carried into the following ones, so a drone with a large share of all messages is
    many small tasks.
    """
    hour = F.substring("timestamp", 1, 13).alias("hour")
    at = parse_event_time(F.col("timestamp")).alias("at")
    nothing = F.lit(None).cast("long").alias("notification_id")
    drone = F.col("drone_id").cast("long").alias("drone_id")
    reports = messages.select(nothing, drone, hour, at, *REPORTED).select("notification_id", "drone_id", "hour", "at", _report().alias("report"))
    alerts = outbox.select("notification_id", drone, hour, at).distinct()
    alerts = alerts.withColumn("report", F.lit(None).cast(reports.schema["report"].dataType))
    rows = reports.unionByName(alerts).where(F.col("drone_id").isNotNull() & F.col("at").isNotNull())
    # The default frame ends with the last row of the same second.
    latest = F.min("report").over(Window.partitionBy("drone_id", "hour").orderBy("at"))
    found = rows.withColumn("report", latest).where(F.col("notification_id").isNotNull())
    earlier = Window.partitionBy("drone_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("drone_id", "hour").agg(F.min("report").alias("last")).withColumn("carried", F.min("last").over(earlier))
    state = F.coalesce("report", "carried")
    return found.join(hours.select("drone_id", "hour", "carried"), ["drone_id", "hour"]).select(
        "notification_id", "drone_id", F.col("at").alias("alert_at"), *[state[c].alias(c) for c in ["reported_at", *REPORTED]]
    )
