"""Ticket and history jobs compared with SQL run in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from curbside.operators import tickets as tk
from curbside.plans import history as hs
from tests.conftest import assert_same_bag

CASES = [
    (hs.tickets_to_messages, hs.TICKETS_TO_MESSAGES_SQL),
    (hs.merge_feeds, hs.MERGE_FEEDS_SQL),
    (hs.report_with_history, hs.REPORT_WITH_HISTORY_SQL),
    (hs.top_states_with_history, hs.TOP_STATES_WITH_HISTORY_SQL),
    (hs.top_streets, hs.TOP_STREETS_SQL),
    (hs.tickets_by_date_hour, hs.TICKETS_BY_DATE_HOUR_SQL),
    (hs.patrol_schedule, hs.PATROL_SCHEDULE_SQL),
    (hs.repeat_offender_plates, hs.REPEAT_OFFENDER_PLATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same_bag(job(spark, path), sql, path)


def _tickets(spark, rows):
    cols = ["summons_number", "violation_code", *tk.TICKET_MESSAGE_COLUMNS[1:]]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_conform_edge_cases(spark):
    rows = [
        ("1", "07", "NY", "007", "PAS", "null", "0", "FORD", "SDN"),
        ("2", None, "NJ", "AB1", "COM", "BK", "2011", "JEEP", "VAN"),
        ("3", "38", None, None, None, None, None, None, None),
    ]
    messages = tk.tickets_to_messages(_tickets(spark, rows)).collect()
    out = {r.plateId if r.plateId else r.violation_code: r for r in messages}
    first = out["007"]
    assert first.violation_code == 7 and first.vehicleColor == "null" and first.drone_id == -1
    assert out[-1].plateState == "" and out[-1].vehicleMake == ""
    assert out[38].plateState == "" and out[38].timestamp == "-1" and out[38].lat == 0.0


def test_non_integer_code_fails_the_job(spark):
    rows = [("1", "x", "NY", "1", "PAS", "BK", "2011", "FORD", "SDN")]
    with pytest.raises(PySparkException):
        tk.tickets_to_messages(_tickets(spark, rows)).collect()


def test_times_and_dates(spark):
    df = spark.createDataFrame(
        [("02/29/2019", "1200A"), ("02/28/2019", "1200P"), ("13/01/2019", "0115P"), ("01/01/2018", "1360A")],
        "d string, t string",
    )
    got = [(r[0], r[1]) for r in df.select(tk.issue_date(df.d), tk.violation_hour(df.t)).collect()]
    assert got[0][0] is None and got[0][1] == 0
    assert str(got[1][0]) == "2019-02-28" and got[1][1] == 12
    assert got[2][0] is None and got[2][1] == 13
    assert got[3][1] is None


@pytest.mark.parametrize(
    "job,sql",
    [(hs.project_tickets, hs.PROJECT_TICKETS_SQL), (hs.fill_ticket_defaults, hs.FILL_TICKET_DEFAULTS_SQL)],
    ids=["project", "fill"],
)
def test_ticket_building_blocks(spark, odd_dir, job, sql):
    assert_same_bag(job(spark, odd_dir), sql, odd_dir)
