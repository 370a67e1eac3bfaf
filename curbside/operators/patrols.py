"""Analyses of the messages that drones send on patrol: plates, flights and hot spots.

``patrol_log`` tables have ``drone_id``, ``sent_at``, a position and what was found there. Rows equal in drone and time are
copies of one message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.components import connected_components
from curbside.operators.messages import is_ticketable
from curbside.session import written

MESSAGE_KEY = ["drone_id", "sent_at"]


def distinct_messages(log: DataFrame) -> DataFrame:
    """Each patrol message once."""
    return log.dropDuplicates(MESSAGE_KEY)


def has_position() -> Column:
    """True if latitude and longitude are finite numbers."""
    return (F.abs("lat") < float("inf")) & (F.abs("long") < float("inf"))


def misread_plates(log: DataFrame) -> DataFrame:
    """Pairs of plates that differ by one replaced, inserted or removed character, with the reads of each.

    ``plate_id`` has fewer reads than ``similar_plate`` and is the likely misreading; ties go to the lower text. Plates
    are compared as written, by code points. Reads are counted per plate first. A plate then meets only
    plates that share a text with one character left out, so plates are never compared pair by pair.
    """
    reads = distinct_messages(log.select(*MESSAGE_KEY, "plate_id")).where(F.col("plate_id") != "")
    plates = reads.groupBy("plate_id").agg(F.count(F.lit(1)).alias("n"))
    places = F.sequence(F.lit(1), F.length("plate_id"))
    without = F.concat(F.substring("plate_id", F.lit(1), F.col("i") - 1), F.substring("plate_id", F.col("i") + 1, F.length("plate_id")))
    shorter = plates.select("plate_id", "n", F.explode(places).alias("i")).select("plate_id", "n", "i", without.alias("rest"))
    other = [F.col("plate_id").alias("similar_plate"), F.col("n").alias("m")]
    # Equal once the character at the same place is left out of both: one was replaced.
    replaced = shorter.join(shorter.select("rest", "i", *other), ["rest", "i"]).where("plate_id < similar_plate")
    # Equal to another plate once a character is left out. Neighbouring equal characters leave the same text.
    removed = shorter.select("plate_id", "n", "rest").distinct().join(plates.select(F.col("plate_id").alias("rest"), *other), "rest")
    pairs = replaced.select("plate_id", "n", "similar_plate", "m").unionByName(removed.select("plate_id", "n", "similar_plate", "m"))
    one, two = F.struct("n", F.col("plate_id").alias("plate")), F.struct(F.col("m").alias("n"), F.col("similar_plate").alias("plate"))
    return pairs.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b")).select(
        F.col("a.plate").alias("plate_id"), F.col("b.plate").alias("similar_plate"), F.col("a.n").alias("n_reads"), F.col("b.n").alias("n_similar_reads")
    )


def _joined_flights(legs: DataFrame, keys: list[str], gap: Column) -> DataFrame:
    """Join legs of a drone into longer ones where the next starts no later than ``gap`` after the last ends.

    Every leg has its times, counts, flown ``distance`` and its first and last known position.
    """
    order = Window.partitionBy(*keys).orderBy("started_at")
    begins = F.lag("ended_at").over(order) + gap < F.col("started_at")
    numbered = legs.withColumn("begins", F.coalesce(begins.cast("int"), F.lit(0))).withColumn("leg", F.sum("begins").over(order))
    earlier = Window.partitionBy(*keys, "leg").orderBy("started_at").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last("end_spot", ignorenulls=True).over(earlier)
    step = F.hypot(F.col("start_spot.lat") - F.col("before.lat"), F.col("start_spot.long") - F.col("before.long"))
    return (
        numbered.withColumn("before", before)
        .groupBy(*keys, "leg")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_messages").alias("n_messages"),
            F.sum("n_violations").alias("n_violations"),
            F.sum(F.col("distance") + F.coalesce(step, F.lit(0.0))).alias("distance"),
            F.min(F.when(F.col("start_spot").isNotNull(), F.struct("started_at", "start_spot"))).start_spot.alias("start_spot"),
            F.max(F.when(F.col("end_spot").isNotNull(), F.struct("started_at", "end_spot"))).end_spot.alias("end_spot"),
        )
        .drop("leg")
    )


def drone_flights(log: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Flights of every drone: a new one begins after more than ``gap_minutes`` without a message.

    Returns ``drone_id``, ``started_at``, ``ended_at``, ``n_messages``, ``n_violations`` and ``distance``, the way between known positions in the
    drones' flat grid. Messages are first joined within each day and the few legs that remain then across days,
    so a drone that sends a large share of all messages is not one task.
    """
    spot = F.when(has_position(), F.struct("lat", "long"))
    legs = distinct_messages(log.select(*MESSAGE_KEY, "lat", "long", "violation_code")).select(
        "drone_id",
        F.to_date("sent_at").alias("day"),
        F.col("sent_at").alias("started_at"),
        F.col("sent_at").alias("ended_at"),
        F.lit(1).cast("long").alias("n_messages"),
        is_ticketable().cast("long").alias("n_violations"),
        F.lit(0.0).alias("distance"),
        spot.alias("start_spot"),
        spot.alias("end_spot"),
    )
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    flights = _joined_flights(_joined_flights(legs, ["drone_id", "day"], gap).drop("day"), ["drone_id"], gap)
    return flights.drop("start_spot", "end_spot")


def cloned_plates(log: DataFrame, minutes: int = 30, distance: float = 1.0) -> DataFrame:
    """Plates read at two places more than ``distance`` apart within ``minutes``.

    Returns ``plate_state``, ``plate_id``, ``n_reads``, ``n_conflicting`` (reads that conflict with another one) and ``first_at``, the first of them.
    A read can conflict with any other, not only the next. Reads are gathered in time slots as long as ``minutes``
    and compared with their own slot and its neighbours.
    """
    plate = ["plate_state", "plate_id"]
    reads = distinct_messages(log.select(*MESSAGE_KEY, *plate, "lat", "long")).where(
        (F.col("plate_id") != "") & F.col("plate_state").isNotNull() & has_position()
    )
    slot = F.window("sent_at", f"{minutes} minutes").start.cast("timestamp_ntz")
    reads = reads.select(*plate, *MESSAGE_KEY, "lat", "long", slot.alias("slot"))
    # Most cars stay where they are: only plates seen in a wide enough area can conflict.
    width = F.hypot(F.max("lat") - F.min("lat"), F.max("long") - F.min("long"))
    wide = reads.groupBy(*plate).agg(F.count(F.lit(1)).alias("n_reads"), width.alias("width")).where(F.col("width") > distance).drop("width")
    reads = reads.join(wide, plate)
    length = F.make_dt_interval(mins=F.lit(minutes))
    near = F.explode(F.array(F.col("slot") - length, F.col("slot"), F.col("slot") + length))
    others = reads.select(*plate, near.alias("slot"), F.col("sent_at").alias("at"), F.col("lat").alias("x"), F.col("long").alias("y"))
    apart = F.hypot(F.col("lat") - F.col("x"), F.col("long") - F.col("y")) > distance
    conflicts = (F.col("at") <= F.col("sent_at") + length) & (F.col("sent_at") <= F.col("at") + length) & apart
    same = [F.col(f"r.{c}") == F.col(f"o.{c}") for c in [*plate, "slot"]]
    found = reads.alias("r").join(others.alias("o"), [*same, conflicts], "left_semi")
    return found.groupBy(*plate, "n_reads").agg(F.count(F.lit(1)).alias("n_conflicting"), F.min("sent_at").alias("first_at")).select(
        *plate, "n_reads", "n_conflicting", "first_at"
    )


def _apart(x: str, y: str) -> Column:
    """Distance between the positions of two aliased tables in the drones' flat grid."""
    return F.hypot(F.col(f"{x}.lat") - F.col(f"{y}.lat"), F.col(f"{x}.long") - F.col(f"{y}.long"))


def _around(cell: str = "cell") -> Column:
    """The cells that can hold a position within the radius of one in ``cell``, itself included; one row each."""
    steps = [(i, k) for i in range(-2, 3) for k in range(-2, 3)]
    return F.explode(F.array(*[F.struct((F.col(f"{cell}.x") + i).alias("x"), (F.col(f"{cell}.y") + k).alias("y")) for i, k in steps]))


def _cell_links(dense: DataFrame, radius: float) -> DataFrame:
    """Pairs of cells ``a``, ``b`` (numbered by ``node``) that hold dense positions within ``radius`` of each other.

    The extents of small boxes within the cells decide nearly all pairs. Positions are compared only between boxes
    whose extents leave it open, for cells that no other pair of boxes links.
    """
    fine = [F.floor(F.col(c) / (radius * 0.7 / 4)) for c in ("lat", "long")]
    boxed = dense.withColumn("box", F.struct(*fine))
    boxes = boxed.groupBy("cell", "node", "box").agg(
        *[f(c).alias(f"{name}_{c}") for c in ("lat", "long") for f, name in ((F.min, "least"), (F.max, "most"))]
    )
    one = boxes.withColumn("near", _around()).alias("p")
    two = boxes.alias("q")
    least, most = [], []
    for c in ("lat", "long"):
        low, high = F.col(f"p.least_{c}") - F.col(f"q.most_{c}"), F.col(f"q.least_{c}") - F.col(f"p.most_{c}")
        least.append(F.greatest(low, high, F.lit(0.0)))
        most.append(F.greatest(-low, -high))
    pairs = written(
        one.join(two, (F.col("p.near") == F.col("q.cell")) & (F.col("p.node") < F.col("q.node")))
        .where(F.hypot(*least) <= radius)
        .select(
            F.col("p.node").alias("a"),
            F.col("q.node").alias("b"),
            F.col("p.box").alias("a_box"),
            F.col("q.box").alias("b_box"),
            (F.hypot(*most) <= radius).alias("sure"),
        ),
        "cell-pairs",
    )
    sure = pairs.where("sure").select("a", "b").distinct()
    open_pairs = pairs.join(sure, ["a", "b"], "left_anti")
    left = boxed.select(F.col("node").alias("a"), F.col("box").alias("a_box"), "lat", "long")
    right = boxed.select(F.col("node").alias("b"), F.col("box").alias("b_box"), "lat", "long").alias("y")
    met = open_pairs.join(left, ["a", "a_box"]).alias("x").join(
        right, (F.col("x.b") == F.col("y.b")) & (F.col("x.b_box") == F.col("y.b_box")) & (_apart("x", "y") <= radius)
    )
    return sure.unionByName(met.select("x.a", "x.b").distinct())


def violation_hot_spots(log: DataFrame, radius: float = 0.02, least: int = 10) -> DataFrame:
    """Places of any shape where violations lie close together: density clusters.

    A violation with ``least`` or more within ``radius``, itself included, is dense; chains of dense ones within the radius of
    each other form a hot spot. Returns ``hot_spot`` (1 has the most violations), the mean position of its dense violations,
    ``n_dense`` and ``n_violations``, all violations within the radius of a dense one.

    Positions fall into cells so small that all in one cell are near each other. In a cell with enough violations every one is
    dense, so positions are only compared for the few in thin cells, however crowded their neighbours are.
    """
    found = distinct_messages(log.select(*MESSAGE_KEY, "lat", "long", "violation_code")).where(is_ticketable() & has_position())
    place = [F.floor(F.col(c) / (radius * 0.7)).alias(n) for c, n in (("lat", "x"), ("long", "y"))]
    spots = found.groupBy("lat", "long").agg(F.count(F.lit(1)).alias("n")).withColumn("cell", F.struct(*place))
    sizes = spots.groupBy("cell").agg(F.sum("n").alias("size"))
    spots = written(spots.join(sizes, "cell"), "found-violations")
    thin = written(spots.where(F.col("size") < least).withColumn("near", _around()), "thin-cells").alias("p")
    close = (F.col("p.near") == F.col("q.cell")) & (_apart("p", "q") <= radius)
    counted = thin.join(spots.alias("q"), close).groupBy("p.cell", "p.lat", "p.long", "p.n").agg(F.sum("q.n").alias("around"))
    counted = written(counted, "counted-violations")
    columns = ["cell", "lat", "long", "n"]
    dense = spots.where(F.col("size") >= least).select(*columns).unionByName(counted.where(F.col("around") >= least).select(*columns))
    # A cell's number packs both of its coordinates.
    dense = dense.withColumn("node", F.shiftleft("cell.x", 32) + F.col("cell.y").bitwiseAND(0xFFFFFFFF))
    dense = written(dense, "dense-violations")
    groups = connected_components(_cell_links(dense, radius))
    dense = written(
        dense.join(groups, "node", "left").withColumn("spot", F.coalesce("component", "node")).select(*columns, "spot"), "hot-spots"
    )
    rim = counted.where(F.col("around") < least).withColumn("near", _around()).alias("p")
    touched = rim.join(dense.alias("q"), close).select("p.lat", "p.long", "p.n", "q.spot").distinct()
    outer = touched.groupBy("spot").agg(F.sum("n").alias("n_outer"))
    mean = [(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in ("lat", "long")]
    result = dense.groupBy("spot").agg(*mean, F.sum("n").alias("n_dense")).join(outer, "spot", "left")
    result = result.withColumn("n_violations", F.col("n_dense") + F.coalesce("n_outer", F.lit(0)))
    # One row per hot spot reaches this window.
    number = F.row_number().over(Window.orderBy(F.col("n_violations").desc(), "lat", "long"))
    return result.select(number.alias("hot_spot"), "lat", "long", "n_dense", "n_violations")
