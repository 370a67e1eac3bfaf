"""One ticket per car and day, kept current while drones keep reporting the same parked cars.

The state holds one row per car and day: the first message of a violation, which the ticket is written from, and the time of
the last one. A message that arrives late moves either end; repeated messages change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.text import parse_event_time
from curbside.functions.wire import parse_messages
from curbside.operators.messages import is_ticketable
from curbside.streaming.report import changelog_stream, current_counts

FIRST_SCHEMA = T.StructType(
    [
        T.StructField("first_at", T.TimestampNTZType()),
        T.StructField("drone_id", T.IntegerType()),
        T.StructField("violation_code", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
    ]
)
TICKET_SCHEMA = T.StructType(
    [
        T.StructField("plate_state", T.StringType()),
        T.StructField("plate_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("first", FIRST_SCHEMA),
        T.StructField("last_at", T.TimestampNTZType()),
    ]
)
_KEYS = ["plate_state", "plate_id", "day"]
_MERGED = {"first": F.min, "last_at": F.max}


def daily_tickets(messages: DataFrame) -> DataFrame:
    """First and last message per car and day of a violation found by a live drone. Works for tables and for streams.

    Plates count as written. Messages without a plate, state, drone or valid time are left out. Of messages sent at the
    same time, the lower drone number comes first, then the lower code and position, missing ones first.
    """
    found = messages.where(is_ticketable() & (F.col("drone_id") != -1) & (F.col("plateId") != "") & F.col("plateState").isNotNull())
    at = parse_event_time(F.col("timestamp")).alias("at")
    # Messages without a valid time form a null day, dropped after summing up, so each time is parsed once.
    timed = found.select(at, "drone_id", "violation_code", "lat", "long", "plateState", "plateId")
    first = F.struct(F.col("at").alias("first_at"), "drone_id", "violation_code", "lat", "long")
    return (
        timed.groupBy(F.col("plateState").alias("plate_state"), F.col("plateId").alias("plate_id"), F.col("at").cast("date").alias("day"))
        .agg(F.min(first).alias("first"), F.max("at").alias("last_at"))
        .where(F.col("day").isNotNull())
    )


def watch_tickets(records: DataFrame, changes_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``daily_tickets`` current over the message topic; progress and state are in ``checkpoint``."""
    return changelog_stream(daily_tickets(parse_messages(records)), changes_path, checkpoint, trigger, TICKET_SCHEMA, _KEYS, _MERGED)


def current_tickets(spark: SparkSession, changes_path: str) -> DataFrame:
    """The tickets as of the last completed batch of ``watch_tickets``, one per car and day."""
    tickets = current_counts(spark, changes_path, TICKET_SCHEMA, _KEYS, _MERGED)
    return tickets.select(*_KEYS, "first.*", "last_at")
