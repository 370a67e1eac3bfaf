"""Jobs over the messages that drones send on patrol (table ``patrol_log``).

``*_SQL`` states the same result in plain SQL over a view named like the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import patrols as op
from curbside.operators import risk, timelines
from curbside.plans.tables import load_table
from curbside.session import written


def misread_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of plates one character apart; the one with fewer reads is probably misread."""
    return op.misread_plates(load_table(spark, data_dir, "patrol_log"))


MISREAD_PLATES_SQL = """
WITH reads AS (SELECT DISTINCT drone_id, sent_at, plate_id FROM patrol_log WHERE plate_id <> ''),
plates AS (SELECT plate_id, count(*) AS n, length(plate_id) AS size FROM reads GROUP BY plate_id)
SELECT a.plate_id, b.plate_id AS similar_plate, a.n AS n_reads, b.n AS n_similar_reads
FROM plates a JOIN plates b
  ON abs(a.size - b.size) <= 1 AND (a.n < b.n OR (a.n = b.n AND a.plate_id < b.plate_id))
 AND levenshtein(a.plate_id, b.plate_id) = 1
"""


def drone_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end, distance and violations of every flight."""
    return op.drone_flights(load_table(spark, data_dir, "patrol_log"))


def cloned_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates read at two distant places within half an hour."""
    return op.cloned_plates(load_table(spark, data_dir, "patrol_log"))


CLONED_PLATES_SQL = """
WITH reads AS (
  SELECT DISTINCT drone_id, sent_at, lat, long, plate_state, plate_id FROM patrol_log
  WHERE plate_id <> '' AND plate_state IS NOT NULL AND isfinite(lat) AND isfinite(long)),
conflicts AS (
  SELECT DISTINCT a.* FROM reads a JOIN reads b ON a.plate_state = b.plate_state AND a.plate_id = b.plate_id
   AND abs(epoch_us(a.sent_at) - epoch_us(b.sent_at)) <= 30 * 60 * 1000000
   AND sqrt((a.lat - b.lat) ** 2 + (a.long - b.long) ** 2) > 1),
totals AS (SELECT plate_state, plate_id, count(*) AS n_reads FROM reads GROUP BY ALL)
SELECT plate_state, plate_id, any_value(n_reads), count(*), min(sent_at)
FROM conflicts JOIN totals USING (plate_state, plate_id) GROUP BY plate_state, plate_id
"""


def violation_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of any shape where drones find violations close together."""
    return op.violation_hot_spots(load_table(spark, data_dir, "patrol_log"))


def violation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the messages of the last seven days, the risk of a violation there as learned from all earlier ones.

    The learned model is stored first, ready for later messages.
    """
    earlier, recent = risk.split_recent(risk.usable_messages(load_table(spark, data_dir, "patrol_log")))
    model = written(risk.learn_risk(earlier), "risk-model")
    return risk.violation_risk(recent, model).select("drone_id", "sent_at", "found", "risk")


def tickets_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ticket for each time a car is parked against the rules, however many messages report it."""
    return timelines.tickets_due(load_table(spark, data_dir, "patrol_log"))


_POSITION = "isfinite(lat) AND isfinite(long)"

TICKETS_DUE_SQL = f"""
WITH reads AS (
  SELECT DISTINCT drone_id, sent_at, lat, long, violation_code, plate_state, plate_id FROM patrol_log
  WHERE violation_code NOT IN (-1, 100) AND plate_id <> '' AND plate_state IS NOT NULL AND {_POSITION}),
steps AS (
  SELECT *, coalesce(sent_at > lag(sent_at) OVER car + INTERVAL 12 HOUR
                     OR sqrt((lat - lag(lat) OVER car) ** 2 + (long - lag(long) OVER car) ** 2) > 0.2, true) AS begins
  FROM reads WINDOW car AS (PARTITION BY plate_state, plate_id ORDER BY sent_at, drone_id)),
stays AS (
  SELECT *, count_if(begins) OVER (PARTITION BY plate_state, plate_id ORDER BY sent_at, drone_id) AS stay FROM steps)
SELECT plate_state, plate_id, min(sent_at), max(sent_at), count(*), first(violation_code ORDER BY sent_at, drone_id),
       first(lat ORDER BY sent_at, drone_id), first(long ORDER BY sent_at, drone_id)
FROM stays GROUP BY plate_state, plate_id, stay
"""


def unwatched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where violations were found before, but no drone passed for more than a day."""
    return timelines.unwatched_places(load_table(spark, data_dir, "patrol_log"))


UNWATCHED_PLACES_SQL = f"""
WITH messages AS (SELECT DISTINCT drone_id, sent_at, lat, long, violation_code FROM patrol_log),
seen AS (
  SELECT floor(lat) + 0.5 AS x, floor(long) + 0.5 AS y, sent_at AS left_at,
         lead(sent_at) OVER (PARTITION BY floor(lat), floor(long) ORDER BY sent_at) AS back_at,
         count_if(violation_code NOT IN (-1, 100)) OVER (PARTITION BY floor(lat), floor(long)) AS n_violations
  FROM messages WHERE {_POSITION})
SELECT x AS lat, y AS long, n_violations, left_at, back_at FROM seen
WHERE n_violations > 0 AND coalesce(back_at, (SELECT max(sent_at) FROM messages)) > left_at + INTERVAL 24 HOUR
"""


def battery_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each drone empties its battery in flight, beside the whole fleet."""
    return timelines.battery_drain(load_table(spark, data_dir, "patrol_log"))


BATTERY_DRAIN_SQL = """
WITH reports AS (SELECT DISTINCT drone_id, sent_at, battery FROM patrol_log WHERE isfinite(battery)),
steps AS (
  SELECT drone_id, epoch(sent_at - lag(sent_at) OVER drone) / 60 AS took, lag(battery) OVER drone - battery AS used
  FROM reports WINDOW drone AS (PARTITION BY drone_id ORDER BY sent_at)),
drones AS (
  SELECT drone_id, coalesce(sum(took) FILTER (WHERE took <= 10 AND used >= 0), 0) AS minutes,
         coalesce(sum(used) FILTER (WHERE took <= 10 AND used >= 0), 0) AS used
  FROM steps GROUP BY drone_id)
SELECT drone_id, minutes, used / nullif(minutes, 0) AS per_minute,
       used / nullif(minutes, 0) / (SELECT sum(used) / nullif(sum(minutes), 0) FROM drones) AS to_fleet
FROM drones
"""
