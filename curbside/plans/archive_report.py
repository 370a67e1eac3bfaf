"""Jobs over the Parquet message archive: counts, filters, rankings, the
report, and re-encoding of archived messages.

Each ``*_SQL`` constant states the same result in plain SQL over a view
named ``message_archive``; the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import analytics, messages as ops, positions, stations, summaries
from curbside.plans.tables import load_messages
from curbside.schema import MESSAGE_COLUMNS
from curbside.session import new_run_dir

_VIOLATION = "violation_code IS NOT NULL AND violation_code <> -1"
_TICKETABLE = "violation_code IS NOT NULL AND violation_code NOT IN (-1, 100)"
_ALERT = "alert IS NOT NULL AND alert <> 0"
_VALID_TIME = (
    "regexp_full_match(timestamp, '\\d{4}/\\d{2}/\\d{2} ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d') "
    "AND try_strptime(timestamp, '%Y/%m/%d %H:%M:%S') IS NOT NULL"
)


def count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of archived messages."""
    return analytics.count_messages(load_messages(spark, data_dir))


COUNT_MESSAGES_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_messages FROM message_archive"


def count_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of archived messages with any alert flag."""
    return analytics.count_alerts(load_messages(spark, data_dir))


COUNT_ALERTS_SQL = f"SELECT CAST(count_if({_ALERT}) AS BIGINT) AS n_alerts FROM message_archive"


def filter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived messages with an alert flag."""
    return ops.filter_alerts(load_messages(spark, data_dir))


FILTER_ALERTS_SQL = f"SELECT * FROM message_archive WHERE {_ALERT}"


def filter_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived messages reporting a violation or alert code."""
    return ops.filter_violations(load_messages(spark, data_dir))


FILTER_VIOLATIONS_SQL = f"SELECT * FROM message_archive WHERE {_VIOLATION}"


def filter_ticketable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived messages reporting a ticketable violation."""
    return ops.filter_ticketable(load_messages(spark, data_dir))


FILTER_TICKETABLE_SQL = f"SELECT * FROM message_archive WHERE {_TICKETABLE}"


def violations_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per exact plate state."""
    return analytics.violations_by_state(load_messages(spark, data_dir))


VIOLATIONS_BY_STATE_SQL = (
    "SELECT plateState, CAST(count(*) AS BIGINT) AS n_violations FROM message_archive "
    f"WHERE {_VIOLATION} GROUP BY plateState"
)


def violations_by_drone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticketable violations per drone, history as drone -1."""
    return analytics.violations_by_drone(load_messages(spark, data_dir))


VIOLATIONS_BY_DRONE_SQL = (
    "SELECT drone_id, CAST(count(*) AS BIGINT) AS n_violations FROM message_archive "
    f"WHERE {_TICKETABLE} GROUP BY drone_id"
)


def violations_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per violation code."""
    return analytics.violations_by_code(load_messages(spark, data_dir))


VIOLATIONS_BY_CODE_SQL = (
    "SELECT violation_code, CAST(count(*) AS BIGINT) AS n_violations FROM message_archive "
    f"WHERE {_VIOLATION} GROUP BY violation_code"
)


def alerts_by_drone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert-flagged messages per drone."""
    return analytics.alerts_by_drone(load_messages(spark, data_dir))


ALERTS_BY_DRONE_SQL = (
    "SELECT drone_id, CAST(count(*) AS BIGINT) AS n_alerts FROM message_archive "
    f"WHERE {_ALERT} GROUP BY drone_id"
)


def violations_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticketable violations per hour of day of the message time."""
    return analytics.violations_by_hour(load_messages(spark, data_dir))


VIOLATIONS_BY_HOUR_SQL = (
    "SELECT CAST(hour(strptime(timestamp, '%Y/%m/%d %H:%M:%S')) AS INTEGER) AS hour, "
    "CAST(count(*) AS BIGINT) AS n_violations FROM message_archive "
    f"WHERE {_TICKETABLE} AND {_VALID_TIME} GROUP BY 1"
)


def violations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticketable violations per calendar day of the message time."""
    return analytics.violations_by_day(load_messages(spark, data_dir))


VIOLATIONS_BY_DAY_SQL = (
    "SELECT CAST(strptime(timestamp, '%Y/%m/%d %H:%M:%S') AS DATE) AS day, "
    "CAST(count(*) AS BIGINT) AS n_violations FROM message_archive "
    f"WHERE {_TICKETABLE} AND {_VALID_TIME} GROUP BY 1"
)


def distinct_plates_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct violating plates per plate state."""
    return analytics.distinct_plates_by_state(load_messages(spark, data_dir))


# Exact distinct counts; the job's estimates must lie within a few percent.
DISTINCT_PLATES_BY_STATE_EXACT_SQL = (
    "SELECT plateState, CAST(count(DISTINCT plateId) AS BIGINT) AS n_plates FROM message_archive "
    f"WHERE {_VIOLATION} AND plateId IS NOT NULL AND plateId <> '' GROUP BY plateState"
)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten plate states with the most violations."""
    return analytics.top_states(load_messages(spark, data_dir), k=10)


TOP_STATES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n_violations DESC, plateState ASC NULLS LAST) AS INTEGER) "
    "AS rank, plateState, n_violations FROM ("
    f"{VIOLATIONS_BY_STATE_SQL}) ORDER BY rank LIMIT 10"
)


def top_drone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drone with the most ticketable violations, history as drone -1."""
    return analytics.top_drone(load_messages(spark, data_dir), k=1)


TOP_DRONE_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n_violations DESC, drone_id ASC NULLS LAST) AS INTEGER) "
    f"AS rank, drone_id, n_violations FROM ({VIOLATIONS_BY_DRONE_SQL}) ORDER BY rank LIMIT 1"
)


def top_drone_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live drone with the most ticketable violations, history left out."""
    return analytics.top_drone(load_messages(spark, data_dir), k=1, include_historical=False)


TOP_DRONE_LIVE_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n_violations DESC, drone_id ASC NULLS LAST) AS INTEGER) "
    "AS rank, drone_id, n_violations FROM ("
    "SELECT drone_id, CAST(count(*) AS BIGINT) AS n_violations FROM message_archive "
    f"WHERE {_TICKETABLE} AND (drone_id IS NULL OR drone_id <> -1) GROUP BY drone_id"
    ") ORDER BY rank LIMIT 1"
)


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive report: totals, top ten states, top drone."""
    return analytics.summary_report(load_messages(spark, data_dir))


def report_sql(source: str) -> str:
    """The archive report over the message rows produced by SQL ``source``."""
    return f"""
WITH m AS ({source}),
states AS (
  SELECT plateState AS item, count(*) AS n FROM m WHERE {_VIOLATION} GROUP BY plateState),
drones AS (
  SELECT drone_id, count(*) AS n FROM m WHERE {_TICKETABLE} GROUP BY drone_id)
SELECT 'messages' AS section, 1 AS rank, '' AS item, CAST(count(*) AS BIGINT) AS n FROM m
UNION ALL
SELECT 'alerts', 1, '', CAST(count_if({_ALERT}) AS BIGINT) FROM m
UNION ALL
SELECT * FROM (
  SELECT 'top_states', CAST(row_number() OVER (ORDER BY n DESC, item ASC NULLS LAST) AS INTEGER),
         item, CAST(n AS BIGINT) FROM states ORDER BY 2 LIMIT 10)
UNION ALL
SELECT * FROM (
  SELECT 'top_drone', CAST(row_number() OVER (ORDER BY n DESC, drone_id ASC NULLS LAST) AS INTEGER),
         CAST(drone_id AS VARCHAR), CAST(n AS BIGINT) FROM drones ORDER BY 2 LIMIT 1)
"""


SUMMARY_REPORT_SQL = report_sql("SELECT * FROM message_archive")


def mask_vehicle_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived messages with heartbeat vehicle fields blanked."""
    return ops.mask_vehicle_fields(load_messages(spark, data_dir))


MASK_VEHICLE_FIELDS_SQL = (
    "SELECT drone_id, timestamp, battery, altitude, temperature, speed, alert, lat, long, violation_code, "
    + ", ".join(
        f"CASE WHEN violation_code = -1 THEN '' ELSE {c} END AS {c}"
        for c in ["plateState", "plateId", "plateType", "vehicleColor", "vehicleYear", "vehicleMake", "vehicleBody"]
    )
    + " FROM message_archive"
)


def assign_violation_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived messages with the code a drone assigns: 100 for alerts."""
    return ops.assign_violation_code(load_messages(spark, data_dir))


ASSIGN_VIOLATION_CODE_SQL = (
    "SELECT drone_id, timestamp, battery, altitude, temperature, speed, alert, lat, long, "
    "CAST(CASE WHEN alert = 1 THEN 100 ELSE coalesce(violation_code, -1) END AS INTEGER) AS violation_code, "
    "plateState, plateId, plateType, vehicleColor, vehicleYear, vehicleMake, vehicleBody FROM message_archive"
)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived messages as wire JSON payloads, heartbeats masked."""
    return ops.encode_messages(load_messages(spark, data_dir)).select("value")


def export_camel_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived messages as camel-case JSON in constructor order, unmasked."""
    return ops.export_camel_json(load_messages(spark, data_dir))


def drone_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live drone: latest message time, battery and position then, message and violation counts."""
    return analytics.drone_last_seen(load_messages(spark, data_dir))


def drone_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten places to station drones, close to the violations that live drones found."""
    return stations.drone_stations(load_messages(spark, data_dir), k=10)


def daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per day and the plates seen in violations over the week that ends with it, from stored summaries."""
    store = f"{new_run_dir(spark, 'daily-summaries')}/summaries"
    summaries.add_messages(load_messages(spark, data_dir), store)
    return summaries.daily_report(summaries.read_summaries(spark, store))


def archive_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive as 100 files of neighbouring positions, read back with the file of each message."""
    archive = f"{new_run_dir(spark, 'by-position')}/archive"
    positions.write_by_position(load_messages(spark, data_dir), archive)
    return positions.read_by_position(spark, archive).select(F.col("_metadata.file_path").alias("file"), *MESSAGE_COLUMNS)
