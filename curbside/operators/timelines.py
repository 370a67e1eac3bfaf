"""Analyses that follow each car, place or drone through the patrol messages in order of time.

What came before a message is looked up hour by hour: rows of one hour are sorted together, and the last one of each hour is
carried into the following ones. So a car or drone with a large share of all messages is many small tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.text import wall_seconds
from curbside.operators.messages import is_ticketable
from curbside.operators.patrols import MESSAGE_KEY, distinct_messages, has_position
from curbside.session import written

CAR = ["plate_state", "plate_id"]


def _hour() -> Column:
    return F.substring(F.col("sent_at").cast("string"), 1, 13).alias("hour")


def _with_latest(rows: DataFrame, keys: list[str], value: str, name: str, own: bool = False) -> DataFrame:
    """Add ``name``: the latest ``value`` that is not null among earlier rows of the same keys, or the row's ``own``.

    ``rows`` has an ``hour`` and sorts by ``event``, a struct that starts with the time; so does ``value``.
    """
    unbounded = Window.unboundedPreceding
    same_hour = Window.partitionBy(*keys, "hour").orderBy("event").rowsBetween(unbounded, 0 if own else -1)
    earlier = Window.partitionBy(*keys).orderBy("hour").rowsBetween(unbounded, -1)
    hours = rows.groupBy(*keys, "hour").agg(F.max(value).alias("last"))
    hours = hours.select(*keys, "hour", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    found = rows.withColumn("found", F.last(value, ignorenulls=True).over(same_hour)).join(hours, [*keys, "hour"])
    return found.withColumn(name, F.coalesce("found", "carried")).drop("found", "carried")


def tickets_due(log: DataFrame, hours: int = 12, distance: float = 0.2) -> DataFrame:
    """One ticket for each time a car is parked against the rules, however many messages report it.

    Violations of one plate belong together while each follows the one before within ``hours`` and no more than
    ``distance`` away. Returns ``plate_state``, ``plate_id``, ``first_at``, ``last_at`` and ``n_reads`` as evidence, and ``violation_code``, ``lat``
    and ``long`` of the first message. Messages without a plate, state or position are left out; of messages sent at
    the same time, the lower drone number comes first.
    """
    reads = distinct_messages(log.select(*MESSAGE_KEY, *CAR, "lat", "long", "violation_code")).where(
        is_ticketable() & (F.col("plate_id") != "") & F.col("plate_state").isNotNull() & has_position()
    )
    event = F.struct("sent_at", "drone_id", "lat", "long", "violation_code").alias("event")
    reads = _with_latest(written(reads.select(*CAR, _hour(), event), "ticketable-reads"), CAR, "event", "before")
    in_time = F.col("event.sent_at") <= F.col("before.sent_at") + F.make_dt_interval(hours=F.lit(hours))
    moved = F.hypot(F.col("event.lat") - F.col("before.lat"), F.col("event.long") - F.col("before.long"))
    stays = F.coalesce(in_time & (moved <= distance), F.lit(False))
    reads = written(reads.select(*CAR, "hour", "event", F.when(~stays, F.col("event")).alias("start")), "parked-cars")
    return (
        _with_latest(reads, CAR, "start", "first", own=True)
        .groupBy(*CAR, "first")
        .agg(F.max("event.sent_at").alias("last_at"), F.count(F.lit(1)).alias("n_reads"))
        .select(*CAR, F.col("first.sent_at").alias("first_at"), "last_at", "n_reads", "first.violation_code", "first.lat", "first.long")
    )


def unwatched_places(log: DataFrame, hours: int = 24, width: float = 1.0) -> DataFrame:
    """Times of more than ``hours`` in which no drone passed a place where violations were found.

    Places are squares of side ``width``. Returns the centre (``lat``, ``long``), the ``n_violations`` ever found there, ``left_at``, when
    the last drone was there, and ``back_at``, when the next one came; null if none has until the latest message of
    all. Messages are first summed up by place and hour.
    """
    spots = distinct_messages(log.select(*MESSAGE_KEY, "lat", "long", "violation_code"))
    latest = spots.agg(F.max("sent_at").alias("latest"))
    square = [F.floor(F.col(c) / width).alias(n) for c, n in (("lat", "x"), ("long", "y"))]
    seen = spots.where(has_position()).groupBy(*square, _hour()).agg(
        F.min("sent_at").alias("came_at"), F.max("sent_at").alias("left_at"), F.count_if(is_ticketable()).alias("n")
    )
    place = Window.partitionBy("x", "y")
    gaps = seen.withColumns({"back_at": F.lead("came_at").over(place.orderBy("hour")), "n_violations": F.sum("n").over(place)})
    # One row is joined to all.
    gaps = gaps.join(F.broadcast(latest)).where(
        (F.col("n_violations") > 0) & (F.coalesce("back_at", "latest") > F.col("left_at") + F.make_dt_interval(hours=F.lit(hours)))
    )
    centre = [((F.col(n) + 0.5) * width).alias(c) for n, c in (("x", "lat"), ("y", "long"))]
    return gaps.select(*centre, "n_violations", "left_at", "back_at")


def battery_drain(log: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """How fast each drone empties its battery in flight, to find worn batteries.

    Returns ``drone_id``, the ``minutes`` flown, ``per_minute`` (percent of a charge) and ``to_fleet``, that rate as a multiple of the
    whole fleet's. Counted is the time between two messages of a drone at most ``gap_minutes`` apart, unless the charge
    rose. Messages without a finite charge are passed over. The rates of drones that never flew are null.
    """
    charged = distinct_messages(log.select(*MESSAGE_KEY, "battery")).where(F.abs("battery") < float("inf"))
    rows = written(charged.select("drone_id", _hour(), F.struct("sent_at", "battery").alias("event")), "battery-reports")
    steps = _with_latest(rows, ["drone_id"], "event", "before")
    took, used = F.col("event.sent_at") - F.col("before.sent_at"), F.col("before.battery") - F.col("event.battery")
    counts = (took <= F.make_dt_interval(mins=F.lit(gap_minutes))) & (used >= 0)
    minutes = (wall_seconds(F.col("event.sent_at")) - wall_seconds(F.col("before.sent_at"))) / 60
    drones = steps.groupBy("drone_id").agg(
        *[F.coalesce(F.sum(F.when(counts, c)), F.lit(0.0)).alias(n) for c, n in ((minutes, "minutes"), (used, "used"))]
    )
    drones = written(drones, "battery-use")
    fleet = drones.agg(F.try_divide(F.sum("used"), F.sum("minutes")).alias("fleet"))
    rate = F.try_divide("used", "minutes")
    # One row is joined to all.
    return drones.join(F.broadcast(fleet)).select("drone_id", "minutes", rate.alias("per_minute"), F.try_divide(rate, F.col("fleet")).alias("to_fleet"))
