"""Jobs over the outbox of sent and failed alert mails.

``*_SQL`` states the same result in plain SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import last_reports
from curbside.operators import outbox as ob
from curbside.plans.tables import load_messages, load_table
from curbside.session import new_run_dir
from curbside.sources.senders import SpoolSender


def notification_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail attempts, failures and the ten most frequent failure texts per alert day."""
    return ob.outcomes_by_day(load_table(spark, data_dir, "notification_outbox"), k=10)


NOTIFICATION_OUTCOMES_BY_DAY_SQL = r"""
WITH attempts AS (
  SELECT CASE WHEN regexp_full_match(timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')
              THEN CAST(try_strptime(timestamp, '%Y/%m/%d %H:%M:%S') AS DATE) END AS alert_day, status, error
  FROM notification_outbox),
days AS (
  SELECT alert_day, count(*) AS n_attempts, count(*) FILTER (WHERE status = 'failed') AS n_failed
  FROM attempts GROUP BY alert_day),
texts AS (
  SELECT alert_day, error, row_number() OVER (PARTITION BY alert_day ORDER BY count(*) DESC, error) AS place
  FROM attempts WHERE status = 'failed' AND error IS NOT NULL GROUP BY alert_day, error),
top AS (SELECT alert_day, list(error ORDER BY place) AS top_errors FROM texts WHERE place <= 10 GROUP BY alert_day)
SELECT days.alert_day, n_attempts, n_failed, coalesce(top_errors, []) AS top_errors
FROM days LEFT JOIN top ON days.alert_day IS NOT DISTINCT FROM top.alert_day
"""


def resend_failed_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every mail that never got through again, into a pickup folder; returns the new attempts."""
    run = new_run_dir(spark, "resend")
    outbox = load_table(spark, data_dir, "notification_outbox")
    attempts = ob.resend_failed(outbox, SpoolSender(f"{run}/mail-spool"), f"{run}/attempts")
    return attempts.select("notification_id", "n_earlier", *ob.MAIL_COLUMNS, "status", "error")


def drone_state_at_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the drone of each alert last reported before it: battery, altitude, speed and position."""
    return last_reports.drone_state_at_alert(load_table(spark, data_dir, "notification_outbox"), load_messages(spark, data_dir))


DRONE_STATE_AT_ALERT_SQL = r"""
WITH reports AS (
  SELECT drone_id, try_strptime(timestamp, '%Y/%m/%d %H:%M:%S') AS sent_at, battery, altitude, speed, lat, long
  FROM message_archive
  WHERE drone_id IS NOT NULL AND regexp_full_match(timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')),
last AS (
  SELECT * FROM reports WHERE sent_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY drone_id, sent_at ORDER BY battery, altitude, speed, lat, long) = 1),
alerts AS (
  SELECT DISTINCT notification_id, drone_id, try_strptime(timestamp, '%Y/%m/%d %H:%M:%S') AS alert_at
  FROM notification_outbox
  WHERE drone_id IS NOT NULL AND regexp_full_match(timestamp, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}'))
SELECT notification_id, a.drone_id, alert_at, sent_at AS reported_at, battery, altitude, speed, lat, long
FROM (SELECT * FROM alerts WHERE alert_at IS NOT NULL) a ASOF LEFT JOIN last ON a.drone_id = last.drone_id AND a.alert_at >= last.sent_at
"""
