"""Daily summaries that grow with new messages, and the archive laid out by position."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from curbside.operators import positions, summaries
from curbside.plans import archive_report as plans
from curbside.plans.tables import load_messages
from curbside.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from tests.conftest import as_bag


def plain_summaries(messages):
    days, plates = defaultdict(lambda: [0, 0, 0]), defaultdict(set)
    for m in messages:
        try:
            day = datetime.strptime(m.timestamp or "", "%Y/%m/%d %H:%M:%S").date()
        except ValueError:
            day = None
        found = m.violation_code not in (None, -1)
        for i, counts in enumerate((True, bool(m.alert), found)):
            days[day][i] += counts
        if found and m.plateId:
            plates[day].add(m.plateId)
    for day, counts in days.items():
        span = [day - timedelta(days=k) for k in range(7)] if day else [None]
        yield day, *counts, len(set().union(*(plates[d] for d in span if d in plates)))


def assert_summaries(rows, messages):
    expected = {r[0]: r for r in plain_summaries(messages)}
    assert len(rows) == len(expected)
    for row in rows:
        assert tuple(row)[:4] == expected[row.message_day][:4]
        assert row.n_plates_7_days == pytest.approx(expected[row.message_day][4], rel=0.05)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_daily_summaries(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_summaries(plans.daily_summaries(spark, folder).collect(), load_messages(spark, folder).collect())


def test_new_days_and_late_messages(spark, odd_dir, tmp_path):
    store, messages = str(tmp_path / "store"), load_messages(spark, odd_dir).where("timestamp < '2026/03/06'")
    untouched = {}
    for part in ("timestamp < '2026/03/03'", "timestamp >= '2026/03/04'", "timestamp like '2026/03/03%'", "timestamp like '2026/03/04%'"):
        summaries.add_messages(messages.where(part), store)
        files = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(store) for f in names if "03-01" in d}
        # Later days leave the files of the first day alone.
        assert files == (untouched := untouched or files)
    once = messages.where("timestamp < '2026/03/06'")
    twice = once.unionByName(messages.where("timestamp like '2026/03/04%'"))
    assert_summaries(summaries.daily_report(summaries.read_summaries(spark, store)).collect(), twice.collect())
    assert summaries.daily_report(summaries.read_summaries(spark, str(tmp_path / "none"))).count() == 0


def read_share(rows):
    """Share of messages in files that a search for a square of side 2 must read, on average over 100 squares."""
    files = defaultdict(list)
    for r in rows:
        files[r.file].append(r)
    needed = 0
    for members in files.values():
        ends = []
        for c in ("lat", "long"):
            values = [m[c] for m in members if m[c] is not None and math.isfinite(m[c])]
            ends.append((min(values), max(values)) if values else None)
        if all(ends):
            (a, b), (c, d) = ends
            needed += len(members) * sum(a <= 92 + 2 * i and b >= 90 + 2 * i and c <= 92 + 2 * k and d >= 90 + 2 * k for i in range(10) for k in range(10))
    return needed / 100 / len(rows), len(files)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_archive_by_position(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = plans.archive_by_position(spark, folder).collect()
    assert as_bag(tuple(r)[1:] for r in rows) == as_bag(tuple(r) for r in load_messages(spark, folder).collect())
    share, n_files = read_share(rows)
    assert share <= 0.08 and n_files <= 100


def test_search_of_an_area_skips_files(spark, tmp_path):
    rng = random.Random(3)
    spots = [(rng.uniform(90, 110), rng.uniform(90, 110)) for _ in range(3000)] + [(0.0, 0.0)] * 1500 + [(None, 1.0), (math.nan, 95.0), (95.0, math.inf)]
    rows = spark.createDataFrame(spots, "lat double, long double")
    messages = rows.select(*[rows[c] if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in ((f.name, f.dataType) for f in MESSAGE_SCHEMA)])
    archive = str(tmp_path / "archive")
    positions.write_by_position(messages, archive, files=50)
    found = positions.search_area(spark, archive, (99.0, 101.0), (99.0, 101.0))
    assert as_bag((r.lat, r.long) for r in found.collect()) == as_bag(s for s in spots[:3000] if 99 <= s[0] <= 101 and 99 <= s[1] <= 101)
    assert found.columns == MESSAGE_COLUMNS
    opened = found.select("_metadata.file_path").distinct().count()
    assert 1 <= opened <= 9
    # The place that a third of all messages share is spread over several files.
    sizes = positions.read_by_position(spark, archive).where("lat = 0").groupBy(positions.TILE).count().collect()
    assert len(sizes) >= 3 and max(r["count"] for r in sizes) <= 700
    positions.write_by_position(messages.limit(0), str(tmp_path / "empty"))
    positions.write_by_position(messages, str(tmp_path / "one"), files=1)
    assert positions.read_by_position(spark, str(tmp_path / "one")).count() == len(spots)

