"""Alerts for which no mail got through in time, kept current while alerts and mails stream in.

Alerts and mails are two topics of one stream, grouped by the alert's position. A join of two streams would report an
alert only once later ones push its watermark on, and would miss mails that are logged too late. Here each
alert's arrival and first sent mail are kept, so the newest alerts are reported too, and a late mail withdraws
the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from curbside.operators.feeds import RECORD_ID
from curbside.streaming.report import changelog_stream, current_counts

DEFAULT_MINUTES = 15

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
        T.StructField("first_sent", T.TimestampNTZType()),
    ]
)
# Copies of an alert are equal, so any of them serves.
_MERGED = {"ingest_ts": F.max, "value": F.max, "first_sent": F.min}


def mail_states(alerts: DataFrame, mails: DataFrame) -> DataFrame:
    """Arrival, payload and first sent mail per alert position.

    ``alerts`` are topic records; ``mails`` has an alert's position, ``attempted_at`` and ``status``. Works for tables and
    for streams. Mails whose alert has not arrived have a null ``ingest_ts``.
    """
    sent = F.when(F.col("status") == "sent", F.col("attempted_at"))
    arrived = alerts.select(*RECORD_ID, "ingest_ts", "value", F.lit(None).cast("timestamp_ntz").alias("sent"))
    answered = mails.select(
        *RECORD_ID, F.lit(None).cast("timestamp_ntz").alias("ingest_ts"), F.lit(None).cast("string").alias("value"), sent.alias("sent")
    )
    return (
        arrived.unionByName(answered)
        .groupBy(*RECORD_ID)
        .agg(F.max("ingest_ts").alias("ingest_ts"), F.max("value").alias("value"), F.min("sent").alias("first_sent"))
        .select(*ALERT_SCHEMA.fieldNames())
    )


def watch_mails(
    alerts: DataFrame, mails: DataFrame, changes_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the mail state of every alert while both streams run; progress and state are in ``checkpoint``."""
    return changelog_stream(mail_states(alerts, mails), changes_path, checkpoint, trigger, ALERT_SCHEMA, RECORD_ID, _MERGED)


def unmailed(states: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Alerts without a mail sent within ``minutes`` of their arrival; a mail after exactly that time counts."""
    in_time = F.col("first_sent") <= F.col("ingest_ts") + F.make_dt_interval(mins=F.lit(minutes))
    late = F.col("ingest_ts").isNotNull() & ~F.coalesce(in_time, F.lit(False))
    return states.where(late).select(*RECORD_ID, "ingest_ts", "value")


def current_unmailed(spark: SparkSession, changes_path: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Alerts not mailed in time as of the last completed batch of ``watch_mails``."""
    return unmailed(current_counts(spark, changes_path, ALERT_SCHEMA, RECORD_ID, _MERGED), minutes)
