"""Outbox reports and repeated sending. All mails here are made up for the tests."""

from __future__ import annotations

import pytest

from curbside.operators.outbox import outcomes_by_day, resend_failed
from curbside.plans import outbox as jobs
from tests.conftest import assert_same_bag

COLUMNS = (
    "notification_id long, attempted_at timestamp_ntz, status string, error string, drone_id long, "
    "timestamp string, from_addr string, to_addr string, subject string, text string, html string"
)


class PickySender:
    """Fails for one drone."""

    def send(self, notification: dict) -> None:
        if notification["drone_id"] == 13:
            raise OSError("mailbox full")


def _outbox(spark, rows):
    frame = spark.createDataFrame(
        [(i, at, status, error, drone, stamp, "a@x", "b@x", "Alert", text, "<p>") for i, at, status, error, drone, stamp, text in rows],
        COLUMNS.replace("timestamp_ntz", "string"),
    )
    return frame.withColumn("attempted_at", frame.attempted_at.cast("timestamp_ntz"))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_outcomes_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    sql = jobs.NOTIFICATION_OUTCOMES_BY_DAY_SQL
    assert_same_bag(jobs.notification_outcomes_by_day(spark, path), sql, path, ["notification_outbox"])


def test_outcomes_of_days_without_failures_or_time(spark):
    rows = [
        (1, "2026-03-02 00:10:00", "sent", None, 7, "2026/03/01 23:59:59", "x"),
        (2, "2026-03-02 00:10:00", "failed", None, 7, "2026-03-01 10:00:00", "x"),
        (3, "2026-03-02 00:10:00", "failed", "Full", 7, None, "x"),
        (3, "2026-03-02 00:10:00", "failed", "full ", 7, None, "x"),
    ]
    got = {str(r.alert_day): tuple(r)[1:] for r in outcomes_by_day(_outbox(spark, rows)).collect()}
    assert got == {"2026-03-01": (1, 0, []), "None": (3, 3, ["Full", "full "])}


def test_only_unsent_notifications_are_sent_again(spark, tmp_path):
    rows = [
        (1, "2026-03-01 10:00:00", "failed", "busy", 7, "-1", "old"),
        (1, "2026-03-01 11:00:00", "failed", "busy", 7, "-1", "new"),
        (1, "2026-03-01 11:00:00", "failed", "busy", 7, "-1", "new"),
        (2, "2026-03-01 10:00:00", "sent", None, 7, "-1", "x"),
        (2, "2026-03-01 11:00:00", "failed", "busy", 7, "-1", "x"),
        (3, "2026-03-01 10:00:00", "failed", None, 13, None, "y"),
    ]
    outbox = _outbox(spark, rows)
    first = resend_failed(outbox, PickySender(), str(tmp_path / "first"))
    got = {r.notification_id: (r.n_earlier, r.text, r.status, r.error) for r in first.collect()}
    assert got == {1: (3, "new", "sent", None), 3: (1, "y", "failed", "OSError: mailbox full")}
    grown = outbox.unionByName(first.drop("n_earlier"))
    second = resend_failed(grown, PickySender(), str(tmp_path / "second"))
    assert [(r.notification_id, r.n_earlier) for r in second.collect()] == [(3, 2)]
    # A folder may serve many runs; each returns only its own attempts.
    again = resend_failed(grown, PickySender(), str(tmp_path / "first"))
    assert [(r.notification_id, r.n_earlier) for r in again.collect()] == [(3, 2)]
