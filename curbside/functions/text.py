"""Text forms of numbers and times used in messages and audit lines, and times as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message time text: four-digit year, then month, day, 24-hour time.
EVENT_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"

# Exact shape of a valid message time, hours 00-23, minutes and seconds 00-59.
_EVENT_TIME_PATTERN = r"^\d{4}/\d{2}/\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def event_time_text(ts: Column) -> Column:
    """Render a timestamp as message time text; fractions of a second are cut.

    Built from the timestamp's own text (``yyyy-MM-dd HH:mm:ss[.ffffff]``),
    so a TIMESTAMP_NTZ wall time is never shifted by the session time zone,
    not even in a daylight-saving gap, as formatting functions would.
    """
    text = ts.cast("string")
    return F.concat(F.translate(F.substring(text, 1, 10), "-", "/"), F.substring(text, 11, 9))


def _int_part(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def parse_event_time(text: Column) -> Column:
    """Message time text to TIMESTAMP_NTZ, or null unless it is a real date-time
    written exactly as ``yyyy/MM/dd HH:mm:ss``.

    Built from its parts, so the result does not depend on the session time zone.
    """
    made = F.try_make_timestamp_ntz(
        _int_part(text, 1, 4),
        _int_part(text, 6, 2),
        _int_part(text, 9, 2),
        _int_part(text, 12, 2),
        _int_part(text, 15, 2),
        _int_part(text, 18, 2),
    )
    return F.when(text.rlike(_EVENT_TIME_PATTERN), made)


def wall_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock TIMESTAMP_NTZ, fraction kept."""
    day = F.unix_date(ts.cast("date")).cast("double") * 86400
    clock = F.hour(ts) * 3600 + F.minute(ts) * 60
    return day + clock + F.extract(F.lit("SECOND"), ts).cast("double")


def plain_number_text(x: Column) -> Column:
    """Shortest decimal text that reads back as the same number, never in
    exponent form; doubles keep at least one digit after the point.

    The digits are the first of the 15-, 16- and 17-significant-digit forms
    that reads back exactly (17 always does), trailing zeros removed, so for
    normal doubles they are the shortest and, among those, the closest to the
    value (Spark's own text is not always shortest before Java 19). Subnormal
    values below about 2.2e-308 may keep one digit more than needed. The
    exponent form is then rewritten by moving the decimal point. Null gives null.
    """
    forms = [F.format_string(f"%.{digits - 1}e", x) for digits in (15, 16, 17)]
    scientific = (
        F.when(forms[0].cast("double") == x, forms[0])
        .when(forms[1].cast("double") == x, forms[1])
        .otherwise(forms[2])
    )
    # Bound by a one-element transform, so the text is formatted once and not at every use.
    rewritten = F.element_at(F.transform(F.array(scientific), _without_exponent), 1)
    # Zero (either sign), NaN and the infinities keep Spark's own text.
    special = (x == 0) | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(x.isNotNull(), F.when(special, x.cast("string")).otherwise(rewritten))


def _without_exponent(scientific: Column) -> Column:
    """Rewrite ``d.ddde+xx`` by moving the decimal point."""
    mantissa = F.substring_index(scientific, "e", 1)
    exponent = F.substring_index(scientific, "e", -1).cast("int")
    unsigned = F.regexp_replace(mantissa, "^-", "")
    # Mantissa digits without the point; trailing zeros carry nothing.
    digits = F.regexp_replace(F.regexp_replace(unsigned, r"\.", ""), "0+$", "")
    point = F.instr(unsigned, ".") - 1 + exponent
    n = F.length(digits)
    body = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n)))
    )
    return F.concat(F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit("")), body)
