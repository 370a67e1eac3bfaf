"""Patrol analyses and the last report before an alert, against SQL and plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from curbside.operators import last_reports, patrols, risk
from curbside.plans import outbox
from curbside.plans import patrols as plans
from tests.conftest import as_bag, assert_same_bag

LOG = "drone_id long, sent_at timestamp_ntz, lat double, long double, battery double, violation_code int, plate_state string, plate_id string"
START = datetime(2026, 3, 1, 23, 30)


@pytest.fixture(params=["odd_dir", "small_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_misread_plates(spark, folder):
    assert_same_bag(plans.misread_plates(spark, folder), plans.MISREAD_PLATES_SQL, folder, ["patrol_log"])


def test_cloned_plates(spark, folder):
    assert_same_bag(plans.cloned_plates(spark, folder), plans.CLONED_PLATES_SQL, folder, ["patrol_log"])


def test_drone_state_at_alert(spark, folder):
    tables = ["message_archive", "notification_outbox"]
    assert_same_bag(outbox.drone_state_at_alert(spark, folder), outbox.DRONE_STATE_AT_ALERT_SQL, folder, tables)


def log_of(spark, rows):
    return spark.createDataFrame(rows, LOG).repartition(3)


def reads_of(spark, plates):
    return log_of(spark, [(i, START, 0.0, 0.0, 1.0, 5, "NY", p) for i, p in enumerate(plates)])


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_alike_plates_by_code_points(spark):
    rng = random.Random(1)
    plates = ["".join(rng.choices("Aaé🚗 ", k=rng.randint(1, 4))) for _ in range(90)] + ["AAAA"] * 50 + ["AAA", "AB", "BA", None, ""]
    n = defaultdict(int)
    for plate in filter(None, plates):
        n[plate] += 1
    pairs = [(a, b, n[a], n[b]) for a in n for b in n if (n[a], a) < (n[b], b) and one_apart(a, b)]
    assert as_bag(tuple(r) for r in patrols.misread_plates(reads_of(spark, plates)).collect()) == as_bag(pairs)


def plain_flights(rows):
    by_drone = defaultdict(dict)
    for drone, at, lat, long, _, code, *_ in rows:
        by_drone[drone][at] = (lat, long, code)
    for drone, messages in by_drone.items():
        flights, last = [], None
        for at in sorted(messages):
            if last is None or at - last > timedelta(minutes=10):
                flights.append([])
            flights[-1].append(at)
            last = at
        for flight in flights:
            spots = [messages[at][:2] for at in flight if all(v is not None and math.isfinite(v) for v in messages[at][:2])]
            found = sum(messages[at][2] not in (None, -1, 100) for at in flight)
            yield drone, flight[0], flight[-1], len(flight), found, sum(map(math.dist, spots, spots[1:]))


def test_flights_across_midnight(spark):
    rng = random.Random(2)
    rows = []
    for drone in (7, 7, 7, 8, 9):
        at = START
        for _ in range(150):
            at += timedelta(seconds=rng.choice([20, 20, 20, 60, 600, 601]))
            lat = rng.choice([None, math.nan, math.inf, *[rng.random()] * 5])
            rows.append((drone, at, lat, rng.random(), 1.0, rng.choice([-1, 5, 100, None]), "", ""))
    unique = list({(r[0], r[1]): r for r in rows}.values())
    found = sorted(tuple(r) for r in patrols.drone_flights(log_of(spark, unique + unique[:60])).collect())
    expected = sorted(plain_flights(unique))
    assert [f[:5] for f in found] == [e[:5] for e in expected]
    assert [f[5] for f in found] == pytest.approx([e[5] for e in expected])


def test_reports_of_one_second(spark):
    nan = math.nan
    reports = [(None, 1.0), (nan, 1.0), (5.0, None), (5.0, nan), (5.0, 2.0), (9.0, 0.0)]
    schema = "drone_id int, timestamp string, battery double, altitude double, speed double, lat double, long double"
    alerts = spark.createDataFrame([(1, 7, "2026/03/02 00:00:00"), (2, 7, "2026/03/01 09:59:59"), (3, 7, "-1")], "notification_id long, drone_id long, timestamp string")
    for k in range(len(reports)):
        # The lowest of those from k on in the order of: numbers, NaN, null.
        rows = [(7, "2026/03/01 10:00:00", battery, altitude, 0.0, 0.0, 0.0) for battery, altitude in reports[:k + 1]]
        found = {r.notification_id: r for r in last_reports.drone_state_at_alert(alerts, spark.createDataFrame(rows, schema)).collect()}
        expected = min(reports[: k + 1], key=lambda r: [(v is None, v != v, v or 0) for v in r])
        assert str((found[1].battery, found[1].altitude)) == str(expected)
        assert set(found) == {1, 2} and found[2].reported_at is None and found[2].battery is None


def test_no_patrols(spark):
    empty = log_of(spark, [(1, START, 0.0, 0.0, 1.0, 5, "NY", "A")]).limit(0)
    for job in (patrols.misread_plates, patrols.drone_flights, patrols.cloned_plates):
        assert job(empty).count() == 0


def plain_hot_spots(points, radius, least):
    near = [[k for k, q in enumerate(points) if math.hypot(p[0] - q[0], p[1] - q[1]) <= radius] for p in points]
    dense = {i for i, around in enumerate(near) if len(around) >= least}
    left = set(dense)
    while left:
        spot, edge = set(), [left.pop()]
        while edge:
            i = edge.pop()
            spot.add(i)
            following = left.intersection(near[i])
            left -= following
            edge += following
        touched = {k for i in spot for k in near[i]}
        yield len(touched), len(spot), *(sum(points[i][c] for i in spot) / len(spot) for c in (0, 1))


@pytest.mark.parametrize("seed", range(3))
def test_hot_spots(spark, seed):
    rng = random.Random(seed)
    # Rounded positions make many distances equal to the radius, up to rounding.
    centres = [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(12)]
    points = [(rng.gauss(x, 0.03), rng.gauss(y, 0.06)) for x, y in centres for _ in range(rng.choice([5, 30, 90]))]
    points += [(0.01 * k, 3.0) for k in range(90)] + [(5.0, 5.0)] * 40 + [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(300)]
    rows = [(i, START, *p, 1.0, 5, "", "") for i, p in enumerate(points)]
    found = patrols.violation_hot_spots(log_of(spark, rows + rows[:50] + [(-1, START, 5.0, 5.0, 1.0, 100, "", "")]), 0.051, 8).collect()
    expected = sorted(plain_hot_spots(points, 0.051, 8), key=lambda s: (-s[0], *s[2:]))
    assert [(r.n_violations, r.n_dense) for r in found] == [s[:2] for s in expected] and len(found) > 5
    assert sorted(r.hot_spot for r in found) == list(range(1, len(found) + 1))
    assert sorted((r.lat, r.long) for r in found) == [pytest.approx(s) for s in sorted(s[2:] for s in expected)]


def test_hot_spots_of_a_patrol_log(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/patrol_log.parquet")
    kept = {(r.drone_id, r.sent_at): (r.lat, r.long) for r in log.where("violation_code not in (-1, 100) and abs(lat) < 1e9 and abs(long) < 1e9").collect()}
    expected = [s[:2] for s in plain_hot_spots(list(kept.values()), 0.02, 10)]
    found = plans.violation_hot_spots(spark, odd_dir).collect()
    assert sorted((r.n_violations, r.n_dense) for r in found) == sorted(expected) and found


def test_violation_risk(spark, small_dir):
    rows = plans.violation_risk(spark, small_dir).collect()
    assert rows and all(0 <= r.risk <= 1 for r in rows)
    # Made-up patrols over a town where violations crowd along one street.
    rng = random.Random(4)
    town = [(START + timedelta(minutes=rng.randrange(28 * 1440)), 95 + rng.random(), 95 + rng.random()) for _ in range(12_000)]
    log = [(i, at, x, y, 1.0, 5 if rng.random() < (0.5 if x < 95.1 else 0.05) else -1, "", "") for i, (at, x, y) in enumerate(town)]
    earlier, recent = risk.split_recent(risk.usable_messages(log_of(spark, log)))
    judged = risk.violation_risk(recent, risk.learn_risk(earlier)).collect()
    latest = max(at for at, *_ in town)
    assert len(judged) == sum(at > latest - timedelta(days=7) for at, *_ in town)
    yes, no = ([r.risk for r in judged if r.found == found] for found in (True, False))
    above = sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no)
    assert above >= 0.65 and 0.5 <= sum(yes + no) / len(judged) / (len(yes) / len(judged)) <= 2
    nothing = risk.learn_risk(earlier.limit(0))
    assert {r.risk for r in risk.violation_risk(recent, nothing).collect()} == {0.5}
