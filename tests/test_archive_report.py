"""Archive jobs compared with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import pytest

from curbside.plans import archive_report as ar
from tests.conftest import as_bag, assert_same_bag, duck_rows

CASES = [
    (ar.count_messages, ar.COUNT_MESSAGES_SQL),
    (ar.count_alerts, ar.COUNT_ALERTS_SQL),
    (ar.filter_alerts, ar.FILTER_ALERTS_SQL),
    (ar.filter_violations, ar.FILTER_VIOLATIONS_SQL),
    (ar.filter_ticketable, ar.FILTER_TICKETABLE_SQL),
    (ar.violations_by_state, ar.VIOLATIONS_BY_STATE_SQL),
    (ar.violations_by_drone, ar.VIOLATIONS_BY_DRONE_SQL),
    (ar.violations_by_code, ar.VIOLATIONS_BY_CODE_SQL),
    (ar.alerts_by_drone, ar.ALERTS_BY_DRONE_SQL),
    (ar.violations_by_hour, ar.VIOLATIONS_BY_HOUR_SQL),
    (ar.violations_by_day, ar.VIOLATIONS_BY_DAY_SQL),
    (ar.top_states, ar.TOP_STATES_SQL),
    (ar.top_drone, ar.TOP_DRONE_SQL),
    (ar.top_drone_live, ar.TOP_DRONE_LIVE_SQL),
    (ar.summary_report, ar.SUMMARY_REPORT_SQL),
    (ar.mask_vehicle_fields, ar.MASK_VEHICLE_FIELDS_SQL),
    (ar.assign_violation_code, ar.ASSIGN_VIOLATION_CODE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same_bag(job(spark, path), sql, path)


def test_distinct_plates_within_tolerance(spark, odd_dir):
    got = {r[0]: r[1] for r in ar.distinct_plates_by_state(spark, odd_dir).collect()}
    want = dict(duck_rows(ar.DISTINCT_PLATES_BY_STATE_EXACT_SQL, odd_dir))
    assert got.keys() == want.keys()
    for state, exact in want.items():
        assert abs(got[state] - exact) <= 0.05 * exact, (state, got[state], exact)


def test_report_on_empty_input(spark):
    from curbside.operators import analytics
    from curbside.schema import MESSAGE_SCHEMA

    empty = spark.createDataFrame([], MESSAGE_SCHEMA)
    rows = as_bag(tuple(r) for r in analytics.summary_report(empty).collect())
    assert rows == as_bag([("messages", 1, "", 0), ("alerts", 1, "", 0)])
    assert analytics.top_states(empty).count() == 0
    assert analytics.count_alerts(empty).collect()[0][0] == 0
