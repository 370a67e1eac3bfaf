"""Drones that have gone silent, kept current while messages stream in.

Time is cut into slots as long as the shortest silence. Two signs of life in one slot are never a silence apart,
so the state holds only the first and the last sign of each drone in each slot, in Spark's checkpointed
state store. A late message widens its slot or fills a new one, which shortens, splits or ends a silence however
late it comes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.text import parse_event_time
from curbside.streaming.report import changelog_stream, current_counts

DEFAULT_MINUTES = 360

SIGN_SCHEMA = T.StructType(
    [
        T.StructField("drone_id", T.LongType()),
        T.StructField("slot", T.TimestampNTZType()),
        T.StructField("first_seen", T.TimestampNTZType()),
        T.StructField("last_seen", T.TimestampNTZType()),
    ]
)
_KEYS = ["drone_id", "slot"]
_MERGED = {"first_seen": F.min, "last_seen": F.max}


def _field(message: Column, name: str, kind: str, sql_type: str) -> Column:
    """A field of a VARIANT object if it is there with exactly this JSON type."""
    field = F.try_variant_get(message, f"$.m.{name}", "variant")
    return F.when(F.schema_of_variant(field) == kind, F.try_variant_get(field, "$", sql_type))


def signs_of_life(records: DataFrame) -> DataFrame:
    """``drone_id`` and time ``seen`` of every record that a live drone sent.

    The payload must be one JSON object with a whole number other than -1 as ``drone_id`` (or ``droneId``) and a valid
    ``timestamp``; whatever else it holds may be wrong. If both spellings are there, ``drone_id`` counts.
    """
    # Spark ignores text after the first JSON value. Wrapped as one of two fields, only a single value
    # leaves exactly those two.
    wrapped = F.try_parse_json(F.concat(F.lit('{"m":'), F.col("value"), F.lit(',"end":1}')))
    # The one-element explode keeps filters from parsing the payload again.
    parsed = records.select(F.explode(F.array(wrapped)).alias("v"))
    single = (F.size(F.try_variant_get("v", "$", "map<string,variant>")) == 2) & F.try_variant_get("v", "$.end", "int").isNotNull()
    named = F.try_variant_get("v", "$.m.drone_id", "variant").isNotNull()
    drone = F.when(named, _field(F.col("v"), "drone_id", "BIGINT", "bigint")).otherwise(_field(F.col("v"), "droneId", "BIGINT", "bigint"))
    signs = parsed.select(
        F.when(single, drone).alias("drone_id"), parse_event_time(_field(F.col("v"), "timestamp", "STRING", "string")).alias("seen")
    )
    return signs.where((F.col("drone_id") != -1) & F.col("seen").isNotNull())


def watch_drones(
    records: DataFrame, changes_path: str, checkpoint: str, minutes: int = DEFAULT_MINUTES, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the first and last sign of life per drone and slot of ``minutes`` while records stream in.

    Repeated records and the order of arrival change nothing. The state grows with drones and time
    slots, not with messages.
    """
    slots = signs_of_life(records).groupBy("drone_id", F.window("seen", f"{minutes} minutes").alias("w"))
    seen = slots.agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    seen = seen.select("drone_id", F.col("w.start").cast("timestamp_ntz").alias("slot"), "first_seen", "last_seen")
    return changelog_stream(seen, changes_path, checkpoint, trigger, SIGN_SCHEMA, _KEYS, _MERGED)


def silences(slots: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Every silence of more than ``minutes``: ``drone_id``, ``silent_since`` and ``back_at`` (null while it lasts).

    A silence lasts if the latest sign of any drone is that much later than the drone's own last one.
    ``slots`` has the columns of ``SIGN_SCHEMA``.
    """
    following = F.lead("first_seen").over(Window.partitionBy("drone_id").orderBy("slot"))
    latest = slots.agg(F.max("last_seen").alias("latest"))
    # One row is joined to all.
    gaps = slots.withColumn("back_at", following).join(F.broadcast(latest))
    limit = F.make_dt_interval(mins=F.lit(minutes))
    return gaps.where(F.coalesce("back_at", "latest") > F.col("last_seen") + limit).select(
        "drone_id", F.col("last_seen").alias("silent_since"), "back_at"
    )


def current_silences(spark: SparkSession, changes_path: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Silences as of the last completed batch of ``watch_drones``, those that still last included."""
    return silences(current_counts(spark, changes_path, SIGN_SCHEMA, _KEYS, _MERGED), minutes)
