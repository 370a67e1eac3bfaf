"""How likely a drone finds a violation at a place, learned from past patrols.

The area is cut into cells of several sizes. Each cell's share of messages with a violation leans on the share of the
larger cell around it, the more so the fewer messages it has: crowded corners speak for themselves, places hardly
visited are judged by their surroundings.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.operators.messages import is_ticketable
from curbside.operators.patrols import MESSAGE_KEY, distinct_messages, has_position

# Widths of the cells from large to small; each is a whole multiple of the next.
WIDTHS = (1.28, 0.32, 0.08, 0.02)
# Messages that the share of the surroundings counts for.
PRIOR = 20.0


def usable_messages(log: DataFrame) -> DataFrame:
    """Distinct messages with a position and a code, and whether they ``found`` a violation."""
    rows = distinct_messages(log.select(*MESSAGE_KEY, "lat", "long", "violation_code"))
    return rows.where(has_position() & F.col("violation_code").isNotNull()).select(
        *MESSAGE_KEY, "lat", "long", is_ticketable().alias("found")
    )


def _cell(width: float) -> list[Column]:
    return [F.floor(F.col("lat") / width).alias("x"), F.floor(F.col("long") / width).alias("y")]


def learn_risk(messages: DataFrame) -> DataFrame:
    """The model: ``risk`` of every cell (``level``, ``x``, ``y``) that ``messages`` (see ``usable_messages``) lie in.

    Level 0 is one cell for everything, with a risk of one half if there are no messages.
    """
    counts = [F.count(F.lit(1)).cast("double").alias("n"), F.count_if("found").cast("double").alias("hits")]
    # Messages are read once; every larger cell adds up the smaller ones in it.
    cells = messages.groupBy(*_cell(WIDTHS[-1])).agg(*counts)
    levels = [cells]
    for small, large in zip(WIDTHS[::-1], WIDTHS[-2::-1]):
        around = [F.floor(F.col(c) / round(large / small)).alias(c) for c in ("x", "y")]
        levels.append(levels[-1].groupBy(*around).agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")))
    whole = levels[-1].agg(F.coalesce(F.sum("hits") / F.sum("n"), F.lit(0.5)).alias("risk"))
    zero = F.lit(0).cast("long")
    model = above = whole.select(F.lit(0).alias("level"), zero.alias("x"), zero.alias("y"), "risk")
    for level, cells in enumerate(reversed(levels), 1):
        ratio = round(WIDTHS[level - 2] / WIDTHS[level - 1]) if level > 1 else None
        outer = [F.floor(F.col(c) / ratio) if ratio else zero for c in ("x", "y")]
        known = above.select(F.col("x").alias("outer_x"), F.col("y").alias("outer_y"), F.col("risk").alias("prior"))
        leaning = (F.col("hits") + PRIOR * F.col("prior")) / (F.col("n") + PRIOR)
        above = (
            cells.withColumns({"outer_x": outer[0], "outer_y": outer[1]})
            .join(known, ["outer_x", "outer_y"])
            .select(F.lit(level).alias("level"), "x", "y", leaning.alias("risk"))
        )
        model = model.unionByName(above)
    return model


def violation_risk(messages: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``risk`` to rows with ``lat`` and ``long``: that of the smallest known cell around them."""
    rows = messages.join(F.broadcast(model.where("level = 0").select("risk")))
    for level, width in enumerate(WIDTHS, 1):
        x, y = _cell(width)
        cells = model.where(F.col("level") == level).select("x", "y", F.col("risk").alias("closer"))
        rows = rows.withColumns({"x": x, "y": y}).join(cells, ["x", "y"], "left")
        rows = rows.withColumn("risk", F.coalesce("closer", "risk")).drop("x", "y", "closer")
    return rows


def split_recent(messages: DataFrame, days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Messages before the last ``days`` days, and those of that time up to the latest message."""
    latest = messages.agg(F.max("sent_at")).first()[0]
    if latest is None:
        return messages, messages
    since = F.lit(latest - timedelta(days=days)).cast("timestamp_ntz")
    return messages.where(F.col("sent_at") <= since), messages.where(F.col("sent_at") > since)
