"""Where to station drones: cluster centres of the violations that live drones found."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.messages import is_ticketable
from curbside.session import written

# The area is cut into at most so many strips each way to find where to start.
STRIPS = 48
# Rounds over all positions refine the best start until no centre moves further than this.
SETTLED = 0.005
MOST_PASSES = 100


def _squares(spots: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((spots[:, None, :2] - centres[None]) ** 2).sum(2)


def _start(cells: np.ndarray, k: int, starts: int) -> np.ndarray:
    """The best centres of several k-means runs over cells (mean position and number of violations)."""
    rng, weight, best = np.random.default_rng(1), cells[:, 2], (np.inf, cells[:k, :2])
    for _ in range(starts):
        centres = cells[rng.choice(len(cells), 1, p=weight / weight.sum()), :2]
        while len(centres) < k:
            # Far cells are likelier to be the next centre.
            far = weight * _squares(cells, centres).min(1)
            if not far.sum():
                break
            centres = np.vstack([centres, cells[rng.choice(len(cells), p=far / far.sum()), :2]])
        for _ in range(100):
            nearest = _squares(cells, centres).argmin(1)
            sums = np.stack([np.bincount(nearest, weight * v, len(centres)) for v in (cells[:, 0], cells[:, 1], np.ones(len(cells)))], 1)
            moved = np.where(sums[:, 2:] > 0, sums[:, :2] / np.maximum(sums[:, 2:], 1e-300), centres)
            if np.allclose(moved, centres):
                break
            centres = moved
        best = min(best, (float((weight * _squares(cells, centres).min(1)).sum()), centres), key=lambda b: b[0])
    return best[1]


def _strip(value: Column, limits: Column) -> Column:
    return F.size(F.filter(limits, lambda limit: limit < value))


def _cells(spots: DataFrame) -> np.ndarray:
    """Positions summed up in a grid of at most ``STRIPS`` by ``STRIPS`` cells, narrower where there are more of them."""
    cuts = [k / STRIPS for k in range(1, STRIPS)]
    limits = spots.agg(*[F.percentile_approx(c, cuts, 10_000).alias(f"{c}_limits") for c in ("lat", "long")])
    placed = [_strip(F.col(c), F.col(f"{c}_limits")).alias(f"{c}_cell") for c in ("lat", "long")]
    n = F.sum("n")
    mean = [F.sum(F.col(c) * F.col("n")) / n for c in ("lat", "long")]
    cells = spots.join(F.broadcast(limits)).select("lat", "long", "n", *placed).groupBy("lat_cell", "long_cell")
    return np.array([tuple(r)[2:] for r in cells.agg(*mean, n).collect()], float)


def _nearest(centres: list[tuple[float, float]]) -> Column:
    """Distance to the nearest centre, and which one that is."""
    distances = [
        F.struct(F.hypot(F.col("lat") - lat, F.col("long") - long).alias("d"), F.lit(lat).alias("lat"), F.lit(long).alias("long"))
        for lat, long in centres
    ]
    return F.array_min(F.array(*distances))


def drone_stations(messages: DataFrame, k: int = 10, starts: int = 16) -> DataFrame:
    """Place k stations so that the squared distances from violations to their nearest station are small.

    Counts ticketable violations of live drones with a finite position, in the drones' flat grid. Returns
    ``station`` (1 has the most violations), its position, ``n_violations`` and their ``mean_distance``. With at
    most k different positions, each is a station. Many starts are tried on positions summed up in a grid; a few
    rounds over all positions then refine the best.
    """
    finite = [F.abs(c) < float("inf") for c in ("lat", "long")]
    live = F.col("drone_id").isNotNull() & (F.col("drone_id") != -1)
    found = messages.where(is_ticketable() & live & finite[0] & finite[1])
    spots = written(found.groupBy("lat", "long").agg(F.count(F.lit(1)).alias("n")), "station-spots")
    centres = [(r["lat"], r["long"]) for r in spots.select("lat", "long").limit(k + 1).collect()]
    if len(centres) > k:
        centres = [tuple(map(float, c)) for c in _start(_cells(spots), k, starts)]
        for _ in range(MOST_PASSES):
            mean = [F.sum(F.col(c) * F.col("n")) / F.sum("n") for c in ("lat", "long")]
            placed = spots.select("lat", "long", "n", _nearest(centres).alias("to"))
            moves = placed.groupBy(F.col("to.lat").alias("x"), F.col("to.long").alias("y")).agg(*mean).collect()
            centres = [tuple(r)[2:] for r in moves]
            if max(max(abs(r[2] - r[0]), abs(r[3] - r[1])) for r in moves) <= SETTLED:
                break
    nearest = spots.select(_nearest(centres or [(0.0, 0.0)]).alias("to"), "n")
    stations = nearest.groupBy(F.col("to.lat").alias("lat"), F.col("to.long").alias("long")).agg(
        F.sum("n").alias("n_violations"), (F.sum(F.col("to.d") * F.col("n")) / F.sum("n")).alias("mean_distance")
    )
    # At most k rows reach this window.
    number = F.row_number().over(Window.orderBy(F.col("n_violations").desc(), "lat", "long"))
    return stations.select(number.alias("station"), "lat", "long", "n_violations", "mean_distance")
