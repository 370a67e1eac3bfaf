"""The notifier's outbox, one row per attempt to send a mail: how sending goes, and second tries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.text import parse_event_time
from curbside.operators.alerts import send_each

MAIL_COLUMNS = ["from_addr", "to_addr", "subject", "text", "html"]


def outcomes_by_day(outbox: DataFrame, k: int = 10) -> DataFrame:
    """Attempts, failures and the k most frequent failure texts per day of the alert.

    Alerts without a valid time form one group with a null day. Failure texts count as
    written; failures without a text only count as failures.
    """
    failed = F.col("status") == "failed"
    attempts = outbox.select(
        parse_event_time(F.col("timestamp")).cast("date").alias("alert_day"),
        failed.alias("failed"),
        F.when(failed, F.col("error")).alias("error"),
    )
    days = attempts.groupBy("alert_day").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.count_if("failed").cast("long").alias("n_failed")
    )
    texts = attempts.where(F.col("error").isNotNull()).groupBy("alert_day", "error").agg(F.count(F.lit(1)).alias("n"))
    # Filtering on the rank lets every task drop all but its own k texts of a day before the shuffle.
    place = F.row_number().over(Window.partitionBy("alert_day").orderBy(F.col("n").desc(), "error"))
    top = (
        texts.withColumn("place", place)
        .where(F.col("place") <= k)
        .groupBy(F.col("alert_day").alias("_day"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "error"))).alias("top"))
    )
    return days.join(top, F.col("alert_day").eqNullSafe(F.col("_day")), "left").select(
        "alert_day",
        "n_attempts",
        "n_failed",
        F.coalesce(F.col("top.error"), F.array().cast("array<string>")).alias("top_errors"),
    )


def unsent_notifications(outbox: DataFrame) -> DataFrame:
    """The latest attempt of every notification that never got through, with ``n_earlier`` attempts.

    Mails are only read and shuffled for failed attempts; sent ones are told apart by their numbers.
    """
    unsent = (
        outbox.groupBy("notification_id")
        .agg(
            F.count(F.lit(1)).alias("n_earlier"),
            F.max("attempted_at").alias("_latest"),
            F.bool_or(F.col("status") == "sent").alias("_reached"),
        )
        .where(~F.col("_reached"))
    )
    latest = outbox.where(F.col("status") != "sent").join(unsent, "notification_id")
    latest = latest.where(F.col("attempted_at") == F.col("_latest")).dropDuplicates(["notification_id"])
    return latest.drop("_latest", "_reached")


def resend_failed(outbox: DataFrame, sender, attempts: str) -> DataFrame:
    """Send every notification that never got through once more; returns the new attempts.

    Each run writes its attempts to a folder of its own below ``attempts``, in the columns of the outbox and
    ``n_earlier``. Add them to the outbox before the next run, which then sends only what failed again.
    A run that is repeated after a crash sends again, under the same ``message_id``.
    """
    notes = unsent_notifications(outbox).select(
        "notification_id",
        "n_earlier",
        "drone_id",
        "timestamp",
        *MAIL_COLUMNS,
        F.concat_ws("-", "notification_id", "n_earlier").alias("message_id"),
    )
    now = F.date_trunc("second", F.current_timestamp()).cast("timestamp_ntz")
    tried = send_each(notes, sender).drop("message_id").withColumn("attempted_at", now)
    run = f"{attempts}/run={uuid.uuid4().hex}"
    tried.write.parquet(run)
    return outbox.sparkSession.read.schema(tried.schema).parquet(run)
