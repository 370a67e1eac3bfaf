"""Counts, groupings and rankings over message tables.

Every aggregation is a partial (map-side) plus final hash aggregate, so a hot
key such as drone -1 or drone 7 reaches the shuffle as one partial count per
task instead of one row per message. Rankings use sort + limit, which Spark
runs as a per-partition top-k followed by a merge of at most k rows per task;
no group is ever gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.text import parse_event_time
from curbside.operators.messages import is_alert, is_ticketable, is_violation

def count_messages(messages: DataFrame) -> DataFrame:
    """One row: every message, all-null and repeated rows included."""
    return messages.agg(F.count(F.lit(1)).alias("n_messages"))


def count_alerts(messages: DataFrame) -> DataFrame:
    """One row: messages with any non-zero alert flag; 0 on empty input."""
    return messages.agg(F.count_if(is_alert()).cast("long").alias("n_alerts"))


def _count_by(messages: DataFrame, predicate: Column, key: str, name: str) -> DataFrame:
    return messages.where(predicate).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def violations_by_state(messages: DataFrame) -> DataFrame:
    """Violations (codes other than -1, 0 and 100 included) per exact plate state."""
    return _count_by(messages, is_violation(), "plateState", "n_violations")


def violations_by_drone(messages: DataFrame, include_historical: bool = True) -> DataFrame:
    """Ticketable violations per drone; history counts as drone -1 unless excluded."""
    predicate = is_ticketable()
    if not include_historical:
        predicate = predicate & (F.col("drone_id").isNull() | (F.col("drone_id") != -1))
    return _count_by(messages, predicate, "drone_id", "n_violations")


def violations_by_code(messages: DataFrame) -> DataFrame:
    """Violations per violation code, live and backfilled alike."""
    return _count_by(messages, is_violation(), "violation_code", "n_violations")


def alerts_by_drone(messages: DataFrame) -> DataFrame:
    """Messages with an alert flag per drone; drones without alerts are absent."""
    return _count_by(messages, is_alert(), "drone_id", "n_alerts")


def _ticketable_times(messages: DataFrame) -> DataFrame:
    # Messages without a valid time keep a null time and fall into a null
    # group that is dropped after aggregating; filtering first would make
    # Spark parse each time twice (once in the filter, once in the projection).
    ts = parse_event_time(F.col("timestamp"))
    return messages.where(is_ticketable()).select(ts.alias("_ts"))


def violations_by_hour(messages: DataFrame) -> DataFrame:
    """Ticketable violations per hour of day of the message's own event time.

    Messages without a valid ``yyyy/MM/dd HH:mm:ss`` time (history, nulls) are left out.
    """
    timed = _ticketable_times(messages)
    counts = timed.groupBy(F.hour("_ts").alias("hour")).agg(F.count(F.lit(1)).alias("n_violations"))
    return counts.where(F.col("hour").isNotNull())


def violations_by_day(messages: DataFrame) -> DataFrame:
    """Ticketable violations per calendar day of the message's own event time."""
    timed = _ticketable_times(messages)
    counts = timed.groupBy(F.col("_ts").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("n_violations"))
    return counts.where(F.col("day").isNotNull())


def distinct_plates_by_state(messages: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct plates per plate state among violating messages.

    HyperLogLog++ sketches are merged map-side, so the shuffle carries one
    small sketch per state and task whatever the number of plates.
    """
    plate = F.col("plateId")
    rows = messages.where(is_violation() & plate.isNotNull() & (plate != ""))
    return rows.groupBy("plateState").agg(
        F.approx_count_distinct(plate, relative_error).cast("long").alias("n_plates")
    )


def _latest_first(ts: Column, battery: Column) -> Column:
    """A number that is larger for later times and, at equal times, for lower batteries (null last).

    Unlike a struct it has a fixed width, so Spark can keep its maximum in a hash aggregate.
    """
    seconds = F.unix_date(ts.cast("date")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    charge = F.coalesce(F.greatest(F.least(battery, F.lit(1e6)), F.lit(-1e6)), F.lit(2e6))
    return (seconds * 10_000_000).cast("decimal(34,12)") - charge.cast("decimal(34,12)")


def drone_last_seen(messages: DataFrame) -> DataFrame:
    """Per live drone, its latest valid message time and the state it reported then.

    ``battery``, ``lat`` and ``long`` come from the latest message (ties go
    to the lowest battery, the cautious reading), with the number of
    messages and of ticketable violations seen. History (drone -1), rows
    without a drone and rows without a valid time are left out. One partial
    aggregate per task and drone keeps a hot drone cheap.
    """
    live = messages.where(F.col("drone_id").isNotNull() & (F.col("drone_id") != -1)).select(
        "drone_id",
        parse_event_time(F.col("timestamp")).alias("_ts"),
        is_ticketable().alias("_ticketable"),
        "battery",
        "lat",
        "long",
    )
    # Untimed messages stay in but are ignored by every aggregate (their order is
    # null), so each time is parsed once; drones with no timed message at all are
    # dropped afterwards.
    ordered = live.withColumn("_order", _latest_first(F.col("_ts"), F.col("battery")))
    grouped = ordered.groupBy("drone_id").agg(
        F.max("_ts").alias("last_seen"),
        *[F.max_by(c, "_order").alias(c) for c in ("battery", "lat", "long")],
        F.count("_ts").alias("n_messages"),
        F.count_if(F.col("_ts").isNotNull() & F.col("_ticketable")).cast("long").alias("n_violations"),
    )
    return grouped.where(F.col("last_seen").isNotNull())


def top_k(counts: DataFrame, key: str, n: str, k: int) -> DataFrame:
    """The k largest groups by ``n``; ties by key ascending, nulls last.

    Returns ``rank`` 1..k. The window only sees the k rows kept by the limit.
    """
    order = [F.col(n).desc(), F.col(key).asc_nulls_last()]
    kept = counts.orderBy(*order).limit(k)
    return kept.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, n)


def top_states(messages: DataFrame, k: int = 10) -> DataFrame:
    """The k plate states with the most violations."""
    return top_k(violations_by_state(messages), "plateState", "n_violations", k)


def top_drone(messages: DataFrame, k: int = 1, include_historical: bool = True) -> DataFrame:
    """The k drones with the most ticketable violations."""
    return top_k(violations_by_drone(messages, include_historical), "drone_id", "n_violations", k)


# --- the archive report --------------------------------------------------

REPORT_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType(), False),
        T.StructField("state", T.StringType(), True),
        T.StructField("drone", T.IntegerType(), True),
        T.StructField("n", T.LongType(), True),
    ]
)


def report_entries(messages: DataFrame) -> DataFrame:
    """Each message as up to four report entries ``(section, state, drone)``.

    Every message counts under ``messages``; an alert flag also under
    ``alerts``; a violation under ``top_states`` with its plate state; a
    ticketable violation under ``top_drone`` with its drone. Grouping these
    entries gives all four report statistics from one scan and one shuffle.
    """
    def entry(section: str, state: Column, drone: Column, cond: Column) -> Column:
        return F.when(
            cond,
            F.struct(
                F.lit(section).alias("section"),
                state.cast("string").alias("state"),
                drone.cast("int").alias("drone"),
            ),
        )

    none = F.lit(None)
    entries = F.array(
        entry("messages", none, none, F.lit(True)),
        entry("alerts", none, none, is_alert()),
        entry("top_states", F.col("plateState"), none, is_violation()),
        entry("top_drone", none, F.col("drone_id"), is_ticketable()),
    )
    exploded = messages.select(F.explode(entries).alias("e")).where(F.col("e").isNotNull())
    return exploded.select("e.section", "e.state", "e.drone")


def report_counts(messages: DataFrame) -> DataFrame:
    """Grouped report entries ``(section, state, drone, n)``."""
    return (
        report_entries(messages)
        .groupBy("section", "state", "drone")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _first_of_section(counts: DataFrame, section: str, order: list[Column], k: int) -> DataFrame:
    # Rows of the wanted section are ordered first and the cut is taken
    # before filtering, so every branch reads the same aggregate and Spark
    # reuses its shuffle instead of pushing a filter down into a new scan.
    in_section = F.col("section") == section
    return counts.orderBy(in_section.desc(), *order).limit(k).where(in_section)


def rank_report(counts: DataFrame, k_states: int = 10, k_drones: int = 1) -> DataFrame:
    """Report rows ``(section, rank, item, n)`` from grouped report entries.

    Totals have rank 1 and item ``""`` and are 0 when absent; the plate
    states and drones are ranked by n descending, then key ascending with
    nulls last.
    """
    n_desc = F.col("n").desc()
    # Both totals from one global aggregate over the shared counts: it always
    # yields a row (0 when a section is absent) and adds no shuffle.
    def total(section: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("section") == section, F.col("n"))), F.lit(0)).cast("long")

    totals = counts.agg(
        F.array(
            *[F.struct(F.lit(s).alias("section"), total(s).alias("n")) for s in ("messages", "alerts")]
        ).alias("_totals")
    ).select(F.inline("_totals")).select(
        "section", F.lit(1).alias("rank"), F.lit("").alias("item"), "n"
    )
    state_order = [n_desc, F.col("state").asc_nulls_last()]
    states = _first_of_section(counts, "top_states", state_order, k_states).select(
        "section",
        F.row_number().over(Window.orderBy(*state_order)).alias("rank"),
        F.col("state").alias("item"),
        "n",
    )
    drone_order = [n_desc, F.col("drone").asc_nulls_last()]
    drones = _first_of_section(counts, "top_drone", drone_order, k_drones).select(
        "section",
        F.row_number().over(Window.orderBy(*drone_order)).alias("rank"),
        F.col("drone").cast("string").alias("item"),
        "n",
    )
    return totals.unionByName(states).unionByName(drones).select(
        "section", F.col("rank").cast("int"), "item", F.col("n").cast("long")
    )


def summary_report(messages: DataFrame, k_states: int = 10, k_drones: int = 1) -> DataFrame:
    """Total messages, total alerts, top plate states and top drone as one table."""
    return rank_report(report_counts(messages), k_states, k_drones)
