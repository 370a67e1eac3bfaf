"""Historical parking tickets: conforming them into messages, and statistics
over the ticket export itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.messages import HEARTBEAT_CODE, mask_vehicle_fields
from curbside.schema import MESSAGE_COLUMNS, TICKET_TO_MESSAGE

# Ticket columns a message needs, by name.
TICKET_MESSAGE_COLUMNS = ["violation_code", *TICKET_TO_MESSAGE.values()]

# Constant telemetry of a backfilled ticket: it has no drone, time or position.
HISTORY_TELEMETRY = {
    "drone_id": -1,
    "timestamp": "-1",
    "battery": -1.0,
    "altitude": -1.0,
    "temperature": -1.0,
    "speed": -1.0,
    "alert": 0,
    "lat": 0.0,
    "long": 0.0,
}


def project_tickets(tickets: DataFrame) -> DataFrame:
    """Keep the eight ticket columns a message is built from, by name.

    Header names may be written as in the export (``Plate ID``) or in snake case
    (``plate_id``); case and outer spaces do not matter. Two columns that stand for the
    same field raise ValueError.
    """
    named: dict[str, list[str]] = {}
    for column in tickets.columns:
        named.setdefault("_".join(column.lower().split()), []).append(column)
    for field in TICKET_MESSAGE_COLUMNS:
        if len(named.get(field, [])) > 1:
            raise ValueError(f"several columns stand for {field}: {named[field]}")
    return tickets.select(*[F.col(f"`{named.get(c, [c])[0]}`").alias(c) for c in TICKET_MESSAGE_COLUMNS])


def ticket_violation_code(code: Column) -> Column:
    """Integer value of a ticket's code text (leading zeros ignored), -1 when null.

    Any other text fails the job, whatever the session's ANSI setting, so a
    bad ticket never turns silently into a heartbeat.
    """
    value = F.trim(code).try_cast("int")
    return (
        F.when(code.isNull(), F.lit(HEARTBEAT_CODE))
        .when(value.isNotNull(), value)
        .otherwise(F.raise_error(F.concat(F.lit("non-integer violation code in ticket: "), code)))
        .cast("int")
    )


def fill_ticket_defaults(tickets: DataFrame) -> DataFrame:
    """Code as integer (null -> -1); the seven text columns with null -> ``""``."""
    return tickets.select(
        ticket_violation_code(F.col("violation_code")).alias("violation_code"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in TICKET_TO_MESSAGE.values()],
    )


def tickets_to_messages(tickets: DataFrame) -> DataFrame:
    """One message per ticket, 17 columns in wire order, heartbeats masked.

    Vehicle fields are taken from their ticket columns by name; the
    telemetry fields get the constants of a backfilled ticket.
    """
    filled = fill_ticket_defaults(project_tickets(tickets))
    constants = {
        name: F.lit(value).cast("int" if isinstance(value, int) else "double" if isinstance(value, float) else "string")
        for name, value in HISTORY_TELEMETRY.items()
    }
    columns = {**constants, "violation_code": F.col("violation_code")}
    columns.update({field: F.col(src) for field, src in TICKET_TO_MESSAGE.items()})
    messages = filled.select(*[columns[name].alias(name) for name in MESSAGE_COLUMNS])
    return mask_vehicle_fields(messages)


# --- statistics over the export -------------------------------------------


def _distinct_tickets(grouped) -> DataFrame:
    # Repeated export rows share their summons number and count once.
    return grouped.agg(F.count_distinct("summons_number").alias("n_tickets"))


def _ranked(counts: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = [F.col("n_tickets").desc(), *[F.col(c).asc_nulls_last() for c in keys]]
    kept = counts.orderBy(*order).limit(k)
    return kept.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *keys, "n_tickets")


def street(name: Column) -> Column:
    """Street key: white space trimmed at both ends, letters upper-cased."""
    return F.upper(F.regexp_replace(name, r"^\s+|\s+$", ""))


def top_streets(tickets: DataFrame, k: int = 10) -> DataFrame:
    """The k streets with the most distinct tickets."""
    # A street name with no visible character is blank; testing the raw text
    # keeps the key expression to one evaluation per row.
    named = tickets.where(F.col("street_name").rlike(r"\S"))
    streets = named.select(street(F.col("street_name")).alias("street"), "summons_number")
    return _ranked(_distinct_tickets(streets.groupBy("street")), ["street"], k)


_ISSUE_DATE_PATTERN = r"^\d{2}/\d{2}/\d{4}\z"
_VIOLATION_TIME_PATTERN = r"^(0[1-9]|1[0-2])[0-5]\d[AP]\z"


def issue_date(text: Column) -> Column:
    """``MM/dd/yyyy`` text to a DATE, null unless it is a real calendar date."""
    year = F.substring(text, 7, 4).cast("int")
    month = F.substring(text, 1, 2).cast("int")
    day = F.substring(text, 4, 2).cast("int")
    made = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(_ISSUE_DATE_PATTERN), made.cast("date"))


def violation_hour(text: Column) -> Column:
    """Hour of day from ``hhmm`` plus A or P on a 12-hour clock; null if invalid."""
    hh = F.substring(text, 1, 2).cast("int")
    pm = F.substring(text, 5, 1) == "P"
    return F.when(text.rlike(_VIOLATION_TIME_PATTERN), (hh % 12) + F.when(pm, 12).otherwise(0))


def tickets_by_date_hour(tickets: DataFrame) -> DataFrame:
    """Distinct tickets per issue date and hour of day; invalid dates or times left out."""
    dated = tickets.select(
        issue_date(F.col("issue_date")).alias("issue_date"),
        violation_hour(F.col("violation_time")).cast("int").alias("hour"),
        "summons_number",
    )
    # Invalid dates or times form null groups, dropped after counting, so the
    # texts are parsed once per row rather than again in a pushed-down filter.
    counts = _distinct_tickets(dated.groupBy("issue_date", "hour"))
    return counts.where(F.col("issue_date").isNotNull() & F.col("hour").isNotNull())


def patrol_schedule(tickets: DataFrame, k: int = 10) -> DataFrame:
    """The k streets with the most distinct tickets for each weekday (1 Monday to 7 Sunday) and hour.

    Blank streets and invalid dates or times are left out; ties go to the first street by name.
    """
    named = tickets.where(F.col("street_name").rlike(r"\S")).select(
        (F.weekday(issue_date(F.col("issue_date"))) + 1).alias("weekday"),
        violation_hour(F.col("violation_time")).cast("int").alias("hour"),
        street(F.col("street_name")).alias("street"),
        "summons_number",
    )
    counts = _distinct_tickets(named.groupBy("weekday", "hour", "street"))
    counts = counts.where(F.col("weekday").isNotNull() & F.col("hour").isNotNull())
    # Filtering on the rank lets every task drop all but its own k streets of an hour before the shuffle.
    place = F.row_number().over(Window.partitionBy("weekday", "hour").orderBy(F.col("n_tickets").desc(), "street"))
    ranked = counts.withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select("weekday", "hour", "rank", "street", "n_tickets")


def repeat_offender_plates(tickets: DataFrame, k: int = 20) -> DataFrame:
    """The k (plate, state) pairs with the most distinct tickets.

    The count is exact: distinct summons numbers are first grouped with their
    (plate, state) key, so a fleet plate holding a large share of tickets is
    spread over many tasks before its final count.
    """
    plates = tickets.where(F.col("plate_id").isNotNull())
    counts = _distinct_tickets(plates.groupBy("plate_id", "registration_state"))
    return _ranked(counts, ["plate_id", "registration_state"], k)
