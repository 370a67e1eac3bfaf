"""Parked cars, unwatched places and batteries, against SQL and plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from curbside.operators import timelines
from curbside.plans import patrols as plans
from tests.conftest import as_bag, assert_same_bag, duck_rows

LOG = "drone_id long, sent_at timestamp_ntz, lat double, long double, battery double, violation_code int, plate_state string, plate_id string"
START = datetime(2026, 3, 1, 20, 30)


@pytest.fixture(params=["odd_dir", "small_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_tickets_due(spark, folder):
    assert_same_bag(plans.tickets_due(spark, folder), plans.TICKETS_DUE_SQL, folder, ["patrol_log"])


def test_unwatched_places(spark, folder):
    assert_same_bag(plans.unwatched_places(spark, folder), plans.UNWATCHED_PLACES_SQL, folder, ["patrol_log"])


def test_battery_drain(spark, folder):
    found = sorted(tuple(r) for r in plans.battery_drain(spark, folder).collect())
    expected = sorted(duck_rows(plans.BATTERY_DRAIN_SQL, folder, ["patrol_log"]))
    assert found and [r[0] for r in found] == [r[0] for r in expected]
    assert all(a == pytest.approx(b, nan_ok=True) for a, b in zip(found, expected))


def log_of(spark, rows):
    return spark.createDataFrame(rows, LOG).repartition(3)


def plain_tickets(rows, hours, distance):
    cars = defaultdict(dict)
    for drone, at, lat, long, _, code, state, plate in rows:
        if code not in (None, -1, 100) and plate and state is not None and all(v is not None and math.isfinite(v) for v in (lat, long)):
            cars[state, plate][at, drone] = (code, lat, long)
    for car, reads in cars.items():
        tickets, last = [], None
        for at, drone in sorted(reads):
            spot = reads[at, drone][1:]
            if last is None or at - last[0] > timedelta(hours=hours) or math.dist(spot, last[1]) > distance:
                tickets.append([])
            tickets[-1].append((at, drone))
            last = at, spot
        for ticket in tickets:
            yield *car, ticket[0][0], ticket[-1][0], len(ticket), *reads[ticket[0]]


def test_cars_parked_for_hours(spark):
    rng = random.Random(3)
    rows = []
    # One plate holds most reads; quarter steps and whole hours make gaps and distances equal to the limits.
    for state, plate, n in (("NY", "BUSY", 400), ("NJ", "BUSY", 40), ("NY", "é 1", 40), (None, "A", 5), ("", "B", 5), ("NY", "", 5)):
        at, lat = START, 0.0
        for _ in range(n):
            at += timedelta(minutes=rng.choice([0, 0, 1, 20, 60, 120, 121, 240]))
            lat += rng.choice([0.0, 0.0, 0.0, 0.25, 0.5])
            rows.append((rng.randrange(10**9), at, rng.choice([lat] * 9 + [None, math.nan]), 1.0, 1.0, rng.choice([5, 5, 5, 7, -1, 100, None]), state, plate))
    found = timelines.tickets_due(log_of(spark, rows + rows[:70]), hours=2, distance=0.25).collect()
    expected = list(plain_tickets(rows, 2, 0.25))
    assert as_bag(tuple(r) for r in found) == as_bag(expected) and max(r.n_reads for r in found) > 5


def test_places_left_alone(spark):
    hours = [0, 1, 3, 5, 5.5, 9]
    # A place with a violation, one without, and the latest message of all at a third place.
    rows = [(1, START + timedelta(hours=h), 0.2, -0.2, 1.0, 5 if h == 3 else -1, "NY", "A") for h in hours]
    rows += [(2, START + timedelta(hours=h), 7.2, 7.2, 1.0, -1, "", "") for h in hours] + [(3, START + timedelta(hours=12), None, 1.0, 1.0, 5, "", "")]
    found = timelines.unwatched_places(log_of(spark, rows + rows[:4]), hours=2).collect()
    at = [START + timedelta(hours=h) for h in hours]
    assert sorted((r.lat, r.long, r.n_violations, r.left_at, r.back_at) for r in found) == [(0.5, -0.5, 1, at[4], at[5]), (0.5, -0.5, 1, at[5], None)]


def test_batteries_that_were_changed(spark):
    charges = [(0, 90.0), (1, 88.0), (2, None), (3, 84.0), (4, 100.0), (14, 90.0), (25, 10.0), (26, math.nan), (27, 8.0)]
    rows = [(1, START + timedelta(minutes=m), 0.0, 0.0, b, -1, "", "") for m, b in charges]
    # Drone 2 drains twice as fast; drone 3 sent one message only.
    rows += [(2, START + timedelta(minutes=m), 0.0, 0.0, 90.0 - 2.4 * m, -1, "", "") for m in range(16)] + [(3, START, 0.0, 0.0, 5.0, -1, "", "")]
    found = {r.drone_id: tuple(r)[1:] for r in timelines.battery_drain(log_of(spark, rows + rows[:5])).collect()}
    fleet = (18 + 36) / 30
    assert found == {1: pytest.approx((15, 1.2, 1.2 / fleet)), 2: pytest.approx((15, 2.4, 2.4 / fleet)), 3: (0, None, None)}


def test_no_messages(spark):
    empty = log_of(spark, [(1, START, 0.0, 0.0, 1.0, 5, "NY", "A")]).limit(0)
    for job in (timelines.tickets_due, timelines.unwatched_places, timelines.battery_drain):
        assert job(empty).count() == 0
