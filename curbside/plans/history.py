"""Jobs over the historical ticket export, alone or merged with the archive.

Each ``*_SQL`` constant states the same result in plain SQL over views named
``message_archive`` and ``ticket_history``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import analytics, tickets as tk
from curbside.operators.messages import merge_feeds as merge
from curbside.plans.archive_report import report_sql
from curbside.plans.tables import load_messages, load_table


def _tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ticket_history")


def project_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight ticket columns a message is built from."""
    return tk.project_tickets(_tickets(spark, data_dir))


PROJECT_TICKETS_SQL = (
    "SELECT violation_code, registration_state, plate_id, plate_type, vehicle_color, "
    "vehicle_year, vehicle_make, vehicle_body_type FROM ticket_history"
)


def fill_ticket_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight columns with the code as an integer (-1 when empty) and empty text for nulls."""
    return tk.fill_ticket_defaults(tk.project_tickets(_tickets(spark, data_dir)))


FILL_TICKET_DEFAULTS_SQL = (
    "SELECT CAST(coalesce(CAST(violation_code AS INTEGER), -1) AS INTEGER) AS violation_code, "
    "coalesce(registration_state, '') AS registration_state, coalesce(plate_id, '') AS plate_id, "
    "coalesce(plate_type, '') AS plate_type, coalesce(vehicle_color, '') AS vehicle_color, "
    "coalesce(vehicle_year, '') AS vehicle_year, coalesce(vehicle_make, '') AS vehicle_make, "
    "coalesce(vehicle_body_type, '') AS vehicle_body_type FROM ticket_history"
)


def tickets_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticket conformed into the 17-field message schema."""
    return tk.tickets_to_messages(_tickets(spark, data_dir))


_CODE = "CAST(coalesce(CAST(violation_code AS INTEGER), -1) AS INTEGER)"


def _masked(column: str) -> str:
    return f"CASE WHEN {_CODE} = -1 THEN '' ELSE coalesce({column}, '') END"


TICKETS_TO_MESSAGES_SQL = f"""
SELECT CAST(-1 AS INTEGER) AS drone_id, '-1' AS timestamp,
       CAST(-1 AS DOUBLE) AS battery, CAST(-1 AS DOUBLE) AS altitude,
       CAST(-1 AS DOUBLE) AS temperature, CAST(-1 AS DOUBLE) AS speed,
       CAST(0 AS INTEGER) AS alert, CAST(0 AS DOUBLE) AS lat, CAST(0 AS DOUBLE) AS long,
       {_CODE} AS violation_code,
       {_masked('registration_state')} AS plateState,
       {_masked('plate_id')} AS plateId,
       {_masked('plate_type')} AS plateType,
       {_masked('vehicle_color')} AS vehicleColor,
       {_masked('vehicle_year')} AS vehicleYear,
       {_masked('vehicle_make')} AS vehicleMake,
       {_masked('vehicle_body_type')} AS vehicleBody
FROM ticket_history
"""


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived messages plus conformed tickets, every row kept."""
    return merge(load_messages(spark, data_dir), tk.tickets_to_messages(_tickets(spark, data_dir)))


MERGE_FEEDS_SQL = f"SELECT * FROM message_archive UNION ALL ({TICKETS_TO_MESSAGES_SQL})"


def report_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive report over archived messages and conformed tickets together."""
    return analytics.summary_report(merge_feeds(spark, data_dir))


REPORT_WITH_HISTORY_SQL = report_sql(MERGE_FEEDS_SQL)


def top_states_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten plate states with the most violations, tickets included."""
    return analytics.top_states(merge_feeds(spark, data_dir), k=10)


TOP_STATES_WITH_HISTORY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_violations DESC, plateState ASC NULLS LAST) AS INTEGER) AS rank,
       plateState, n_violations
FROM (SELECT plateState, CAST(count(*) AS BIGINT) AS n_violations FROM ({MERGE_FEEDS_SQL})
      WHERE violation_code IS NOT NULL AND violation_code <> -1 GROUP BY plateState)
ORDER BY rank LIMIT 10
"""


def top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten streets with the most tickets."""
    return tk.top_streets(_tickets(spark, data_dir), k=10)


TOP_STREETS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY n_tickets DESC, street ASC) AS INTEGER) AS rank, street, n_tickets
FROM (SELECT street, CAST(count(DISTINCT summons_number) AS BIGINT) AS n_tickets
      FROM (SELECT upper(regexp_replace(street_name, '^\s+|\s+$', '', 'g')) AS street, summons_number
            FROM ticket_history)
      WHERE street IS NOT NULL AND street <> '' GROUP BY street)
ORDER BY rank LIMIT 10
"""


def tickets_by_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickets per issue date and hour of day."""
    return tk.tickets_by_date_hour(_tickets(spark, data_dir))


TICKETS_BY_DATE_HOUR_SQL = r"""
SELECT issue_date, hour, CAST(count(DISTINCT summons_number) AS BIGINT) AS n_tickets
FROM (SELECT CAST(try_strptime(issue_date, '%m/%d/%Y') AS DATE) AS issue_date,
             CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) % 12
                  + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) AS hour,
             summons_number
      FROM ticket_history
      WHERE regexp_full_match(issue_date, '\d{2}/\d{2}/\d{4}')
        AND regexp_full_match(violation_time, '(0[1-9]|1[0-2])[0-5]\d[AP]'))
WHERE issue_date IS NOT NULL
GROUP BY issue_date, hour
"""


def patrol_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where to send drones when: the ten streets with the most tickets per weekday and hour."""
    return tk.patrol_schedule(_tickets(spark, data_dir), k=10)


PATROL_SCHEDULE_SQL = r"""
SELECT weekday, hour, CAST(row_number() OVER (PARTITION BY weekday, hour ORDER BY n_tickets DESC, street) AS INTEGER) AS rank,
       street, n_tickets
FROM (SELECT CAST(isodow(CAST(try_strptime(issue_date, '%m/%d/%Y') AS DATE)) AS INTEGER) AS weekday,
             CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) % 12
                  + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) AS hour,
             upper(regexp_replace(street_name, '^\s+|\s+$', '', 'g')) AS street,
             CAST(count(DISTINCT summons_number) AS BIGINT) AS n_tickets
      FROM ticket_history
      WHERE regexp_full_match(issue_date, '\d{2}/\d{2}/\d{4}')
        AND regexp_full_match(violation_time, '(0[1-9]|1[0-2])[0-5]\d[AP]')
      GROUP BY ALL)
WHERE weekday IS NOT NULL AND street <> ''
QUALIFY rank <= 10
"""


def repeat_offender_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty (plate, state) pairs with the most tickets."""
    return tk.repeat_offender_plates(_tickets(spark, data_dir), k=20)


REPEAT_OFFENDER_PLATES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_tickets DESC, plate_id ASC NULLS LAST,
                                      registration_state ASC NULLS LAST) AS INTEGER) AS rank,
       plate_id, registration_state, n_tickets
FROM (SELECT plate_id, registration_state, CAST(count(DISTINCT summons_number) AS BIGINT) AS n_tickets
      FROM ticket_history WHERE plate_id IS NOT NULL GROUP BY plate_id, registration_state)
ORDER BY rank LIMIT 20
"""
