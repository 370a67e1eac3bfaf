"""A message archive laid out by position, so that a search for a small area reads few of its files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA

# Column that names a file's tile; a folder name, not part of a message.
TILE = "tile"


def _slot(value: Column, limits: Column, row: Column) -> Column:
    """Number of the interval between ``limits`` that a value falls in.

    A value so frequent that several limits equal it is dealt over all of their intervals.
    """
    below = F.size(F.filter(limits, lambda limit: limit < value))
    equal = F.size(F.filter(limits, lambda limit: limit == value))
    return below + F.when(equal > 1, F.pmod(row, equal)).otherwise(0)


def write_by_position(messages: DataFrame, archive: str, files: int = 100) -> None:
    """Write all messages to the new folder ``archive`` as at most ``files`` Parquet files of neighbouring positions.

    The area is cut into strips of equally many messages by latitude and each strip into tiles by longitude, so crowded
    places get small tiles. Messages without a finite position get files of their own. The extent of every tile is
    kept in ``archive``-tiles, for ``search_area``.
    """
    # Tiles are given a tenth of the files less than there are; the others take messages without a position.
    side = max(1, math.isqrt(max(1, files - max(1, files // 10))))
    spare = max(1, files - side * side)
    cuts = [k / side for k in range(1, side)] or [0.5]
    finite = (F.abs("lat") < float("inf")) & (F.abs("long") < float("inf"))
    row = F.monotonically_increasing_id()
    placed = messages.where(finite)
    lats = placed.agg(F.percentile_approx("lat", cuts, 10_000).alias("lats"))
    # One row each is joined to all: the limits of the strips, then at most ``side`` rows of tile limits.
    strip = _slot(F.col("lat"), F.coalesce("lats", F.array().cast("array<double>")), row)
    striped = messages.join(F.broadcast(lats)).withColumn("strip", F.when(finite, strip if side > 1 else F.lit(0)))
    longs = striped.where(finite).groupBy("strip").agg(F.percentile_approx("long", cuts, 10_000).alias("longs"))
    tile = F.col("strip") * side + (_slot(F.col("long"), F.col("longs"), row) if side > 1 else F.lit(0))
    tiled = striped.join(F.broadcast(longs), "strip", "left").select(
        *MESSAGE_COLUMNS, F.coalesce(tile, side * side + F.pmod(row, spare)).cast("int").alias(TILE)
    )
    tiled.repartition(files, TILE).write.partitionBy(TILE).parquet(archive)
    _tiles(messages.sparkSession, archive).write.parquet(f"{archive}-tiles")


def _tiles(spark: SparkSession, archive: str) -> DataFrame:
    """Extent of every tile by its finite positions."""
    ends = [
        f(F.when(F.abs(c) < float("inf"), F.col(c))).alias(f"{name}_{c}") for c in ("lat", "long") for f, name in ((F.min, "least"), (F.max, "most"))
    ]
    return read_by_position(spark, archive).groupBy(TILE).agg(*ends)


def read_by_position(spark: SparkSession, archive: str) -> DataFrame:
    """The whole archive with the tile of each message."""
    schema = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField(TILE, T.IntegerType())])
    return spark.read.schema(schema).parquet(archive)


def search_area(spark: SparkSession, archive: str, lat: tuple[float, float], long: tuple[float, float]) -> DataFrame:
    """Messages with a position in the area, borders included; files of other tiles are not opened."""
    meets = (F.col("least_lat") <= lat[1]) & (F.col("most_lat") >= lat[0]) & (F.col("least_long") <= long[1]) & (F.col("most_long") >= long[0])
    tiles = [r[0] for r in spark.read.parquet(f"{archive}-tiles").where(meets).select(TILE).collect()]
    inside = F.col("lat").between(*lat) & F.col("long").between(*long)
    return read_by_position(spark, archive).where(F.col(TILE).isin(tiles) & inside).select(*MESSAGE_COLUMNS)
