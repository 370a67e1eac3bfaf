"""Alerts: routing, audit log lines, notifications and their delivery outcome."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.text import plain_number_text
from curbside.functions.wire import decode_messages
from curbside.schema import OUTBOX_COLUMNS
from curbside.session import ship_package

# Audit line texts printed by the router and the notifier for each message;
# {id}, {lat}, {long} and {code} are the decoded values.
MESSAGE_RECEIVED = "New message received from drone number {id}"
ALERT_RECEIVED = "Alert received from drone number {id}"
POSITION_LINE = "> {id}: 📍 - lat:{lat}, long:{long}"
CODE_LINE = "> {id}: ❗ - Violation Code :{code}"
ALERT_LINE = "> {id}: Alert!"
SEPARATOR_LINE = "---"

# Notification sent for each alert: subject, plain text and an HTML body
# holding a 600x300 road map at zoom 16 centred on the alert with a red marker.
NOTIFICATION_SUBJECT = "Alert"
NOTIFICATION_TEXT = "This is an alert!\n"
NOTIFICATION_HTML = (
    "<html><body><img width='600' src='{map_url}?center={lat},{long}&zoom=16&scale=1&size=600x300"
    "&maptype=roadmap&format=png&visual_refresh=true"
    "&markers=size:mid%7Ccolor:0xff0000%7Clabel:%7C{lat},{long}'></body></html>"
)
NO_POSITION_HTML = "<html><body>The position of the drone is unknown.</body></html>"

_PLACEHOLDER = re.compile(r"\{(\w+)\}")

# JSON text of the key "alert" with the integer value 1 (any white space).
_ALERT_ONE_PATTERN = r'"alert"\s*:\s*1(?![0-9.eE])'



def fill_template(template: str, values: dict[str, Column]) -> Column:
    """Build ``template`` as a string column, each ``{name}`` replaced by a column."""
    parts: list[Column] = []
    position = 0
    for match in _PLACEHOLDER.finditer(template):
        if match.start() > position:
            parts.append(F.lit(template[position : match.start()]))
        parts.append(values[match.group(1)])
        position = match.end()
    if position < len(template):
        parts.append(F.lit(template[position:]))
    return F.concat(*parts)


def _line_values() -> dict[str, Column]:
    return {
        "id": F.col("drone_id").cast("string"),
        "lat": plain_number_text(F.col("lat")),
        "long": plain_number_text(F.col("long")),
        "code": F.col("violation_code").cast("string"),
    }


def _log_lines(decoded: DataFrame, lines: list[Column]) -> DataFrame:
    ok = decoded.where(F.col("error").isNull())
    exploded = ok.select(
        "partition", "offset", F.posexplode(F.array_compact(F.array(*lines))).alias("_pos", "line")
    )
    return exploded.select("partition", "offset", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def message_log(records: DataFrame) -> DataFrame:
    """Audit lines per strictly decoded message: receipt, position, code, an
    alert marker when the flag is 1, and a separator. Undecodable records
    give no lines."""
    v = _line_values()
    lines = [
        fill_template(MESSAGE_RECEIVED, v),
        fill_template(POSITION_LINE, v),
        fill_template(CODE_LINE, v),
        F.when(F.col("alert") == 1, fill_template(ALERT_LINE, v)),
        F.lit(SEPARATOR_LINE),
    ]
    return _log_lines(decode_messages(records, keep=["partition", "offset"]), lines)


def alert_log(records: DataFrame) -> DataFrame:
    """Three audit lines per strictly decoded alert record: receipt, position, code."""
    v = _line_values()
    lines = [fill_template(ALERT_RECEIVED, v), fill_template(POSITION_LINE, v), fill_template(CODE_LINE, v)]
    return _log_lines(decode_messages(records, keep=["partition", "offset"]), lines)


def _header(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value"))


def routed_alerts(records: DataFrame) -> DataFrame:
    """Records to forward to the alert topic: those whose strict decode shows
    alert exactly 1, with key and payload unchanged (never re-encoded).

    Headers name the source topic, partition and offset of each forwarded record.
    """
    # Only a payload whose text can hold the key "alert" with the value 1 can
    # be forwarded; a regular expression finds those cheaply, so the full
    # strict decode runs on candidates only. Payloads with \u escapes (which
    # could spell the key differently) are always decoded.
    candidates = records.where(
        F.col("value").rlike(_ALERT_ONE_PATTERN) | F.col("value").contains("\\u")
    )
    decoded = decode_messages(candidates, keep=["topic", "partition", "offset", "key", "value"])
    alerts = decoded.where(F.col("error").isNull() & (F.col("alert") == 1))
    return alerts.select(
        "key",
        "value",
        F.array(
            _header("source_topic", F.col("topic")),
            _header("source_partition", F.col("partition")),
            _header("source_offset", F.col("offset")),
        ).alias("headers"),
    )


def header_value(name: str) -> Column:
    """Text of the first header called ``name`` of a topic record, or null."""
    return F.expr(f"cast(element_at(filter(headers, h -> h.key = '{name}'), 1).value as string)")


def render_notifications(alerts: DataFrame, from_addr: str, to_addr: str, map_url: str) -> DataFrame:
    """One notification per decoded alert: addresses, subject, text and an HTML
    map of the alert position, or a note that the position is unknown. Extra columns of ``alerts`` are kept."""
    html = fill_template(
        NOTIFICATION_HTML,
        {
            "map_url": F.lit(map_url),
            "lat": plain_number_text(F.col("lat")),
            "long": plain_number_text(F.col("long")),
        },
    )
    return alerts.select(
        F.col("drone_id"),
        F.lit(from_addr).alias("from_addr"),
        F.lit(to_addr).alias("to_addr"),
        F.lit(NOTIFICATION_SUBJECT).alias("subject"),
        F.lit(NOTIFICATION_TEXT).alias("text"),
        F.coalesce(html, F.lit(NO_POSITION_HTML)).alias("html"),
    )


def _describe(error: BaseException) -> str:
    text = str(error).strip()
    return f"{type(error).__name__}: {text}" if text else type(error).__name__


def send_each(notifications: DataFrame, sender, delivery: str = "0") -> DataFrame:
    """Send every notification with ``sender`` on the executors and return each row with
    ``status`` "sent" or "failed" and the failure text in ``error``.

    ``sender`` is any picklable object with ``send(notification: dict)`` that
    raises on failure; one failed send never stops the others. Each notification
    without a column ``message_id`` gets one from ``delivery`` (the micro-batch), its task and its
    row, which stays the same when the task or the batch is repeated.
    """

    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row, task = 0, TaskContext.get().partitionId()
        for batch in batches:
            status, error = [], []
            for note in batch.to_dict("records"):
                row += 1
                try:
                    sender.send({"message_id": f"{delivery}-{task}-{row}", **note})
                except Exception as failure:
                    status.append("failed")
                    error.append(_describe(failure))
                else:
                    status.append("sent")
                    error.append(None)
            yield batch.assign(status=status, error=error)

    ship_package(notifications.sparkSession)
    outcome = [T.StructField("status", T.StringType()), T.StructField("error", T.StringType())]
    return notifications.mapInPandas(deliver, T.StructType([*notifications.schema.fields, *outcome]))


def send_notifications(notifications: DataFrame, sender, delivery: str = "0") -> DataFrame:
    """Send every rendered notification (see ``send_each``) and return the outbox."""
    return send_each(notifications.select(*OUTBOX_COLUMNS[:6]), sender, delivery)
