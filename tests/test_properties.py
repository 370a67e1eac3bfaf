"""Property checks: encoding then reading back gives every field exactly."""

from __future__ import annotations

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from curbside.functions.wire import decode_messages, parse_messages
from curbside.operators.messages import encode_messages, export_camel_json
from curbside.schema import MESSAGE_COLUMNS, MESSAGE_FIELDS, MESSAGE_SCHEMA, VEHICLE_FIELDS
from pyspark.sql import types as T

_INT = st.integers(min_value=-(2**31), max_value=2**31 - 1)
_DOUBLE = st.floats(allow_nan=False, allow_infinity=False)
_TEXT = st.text(max_size=12)


def _field(dtype, nullable: bool):
    base = _INT if isinstance(dtype, T.IntegerType) else _DOUBLE if isinstance(dtype, T.DoubleType) else _TEXT
    return st.one_of(st.none(), base) if nullable else base


def _message(nullable: bool):
    fields = []
    for name, dtype in MESSAGE_FIELDS:
        if name == "violation_code":
            codes = st.one_of(st.none(), st.just(-1), _INT) if nullable else st.one_of(st.just(-1), st.just(100), _INT)
            fields.append(codes)
        else:
            fields.append(_field(dtype, nullable))
    return st.tuples(*fields)


def _masked(row: tuple) -> tuple:
    out = list(row)
    if row[MESSAGE_COLUMNS.index("violation_code")] == -1:
        for name in VEHICLE_FIELDS:
            out[MESSAGE_COLUMNS.index(name)] = ""
    return tuple(out)


def _same(a: tuple, b: tuple) -> bool:
    return all(
        (x is None and y is None)
        or (x == y and (not isinstance(x, float) or math.copysign(1, x) == math.copysign(1, y)))
        for x, y in zip(a, b)
    )


@settings(max_examples=12, deadline=None)
@given(st.lists(_message(nullable=True), min_size=1, max_size=25))
def test_encode_then_parse(spark, rows):
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    back = parse_messages(encode_messages(messages)).collect()
    want = sorted((_masked(r) for r in rows), key=repr)
    got = sorted((tuple(r) for r in back), key=repr)
    assert len(got) == len(want)
    assert all(_same(a, b) for a, b in zip(got, want))


@settings(max_examples=12, deadline=None)
@given(st.lists(_message(nullable=False), min_size=1, max_size=25))
def test_encode_then_decode_strictly(spark, rows):
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    decoded = decode_messages(encode_messages(messages)).collect()
    assert all(r.error is None for r in decoded)
    got = sorted((tuple(r[c] for c in MESSAGE_COLUMNS) for r in decoded), key=repr)
    assert all(_same(a, b) for a, b in zip(got, sorted((_masked(r) for r in rows), key=repr)))
    camel = decode_messages(export_camel_json(messages)).collect()
    got_camel = sorted((tuple(r[c] for c in MESSAGE_COLUMNS) for r in camel), key=repr)
    assert all(_same(a, b) for a, b in zip(got_camel, sorted(rows, key=repr)))


def _plain_repr(x: float) -> str:
    """Python's shortest round-trip digits, written without an exponent."""
    from decimal import Decimal

    text = format(Decimal(repr(x)), "f")
    return text if "." in text else text + ".0"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, allow_subnormal=False), min_size=1, max_size=40))
def test_plain_number_text_is_shortest_and_exact(spark, values):
    from pyspark.sql import functions as F

    from curbside.functions.text import plain_number_text

    df = spark.createDataFrame([(v,) for v in values], "x double")
    for x, text in df.select("x", plain_number_text(F.col("x"))).collect():
        assert "e" not in text.lower() and "." in text
        assert float(text) == x
        if x != 0.0:
            assert text == _plain_repr(x)


_GOOD = {"integer": _INT, "number": st.one_of(_INT, _DOUBLE), "string": _TEXT}
_WRONG = {
    "integer": st.one_of(st.floats(allow_nan=False, allow_infinity=False), _TEXT, st.booleans(),
                         st.integers(min_value=2**31, max_value=2**40)),
    "number": st.one_of(_TEXT, st.booleans(), st.just([1])),
    "string": st.one_of(_INT, st.booleans(), st.just({"a": 1})),
}


def _kind(dtype) -> str:
    return "integer" if isinstance(dtype, T.IntegerType) else "number" if isinstance(dtype, T.DoubleType) else "string"


@st.composite
def _payload(draw):
    """A JSON object whose fields are each missing, null, wrongly typed or good,
    under the wire spelling, the other spelling, or both."""
    from curbside.schema import ALTERNATE_SPELLINGS

    # Half the payloads are clean (every field present and well typed, only
    # the spellings vary), so both outcomes of the decode are exercised.
    clean = draw(st.booleans())
    obj, expected, ok = {}, {}, True
    for name, dtype in MESSAGE_FIELDS:
        kind = _kind(dtype)
        spellings = [name] + ([ALTERNATE_SPELLINGS[name]] if name in ALTERNATE_SPELLINGS else [])
        options = ([] if clean else ["missing"]) + spellings + (["both"] if len(spellings) == 2 else [])
        placed = draw(st.sampled_from(options))
        keys = spellings if placed == "both" else [] if placed == "missing" else [placed]
        values = {}
        for key in keys:
            choice = "good" if clean else draw(st.sampled_from(["good", "good", "good", "null", "wrong"]))
            values[key] = None if choice == "null" else draw(_GOOD[kind] if choice == "good" else _WRONG[kind])
            obj[key] = values[key]
        if not keys:
            ok = False
            continue
        winner = name if name in values else keys[0]
        value = values[winner]
        good = value is not None and not isinstance(value, bool) and (
            (kind == "integer" and isinstance(value, int) and -(2**31) <= value < 2**31)
            or (kind == "number" and isinstance(value, (int, float)))
            or (kind == "string" and isinstance(value, str))
        )
        ok = ok and good
        expected[name] = float(value) if kind == "number" and good else value
    return json.dumps(obj), ok, expected


@settings(max_examples=10, deadline=None)
@given(st.lists(_payload(), min_size=10, max_size=30))
def test_strict_decode_matches_the_rules(spark, cases):
    records = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(cases)], "offset long, value string")
    rows = {r.offset: r for r in decode_messages(records, keep=["offset"]).collect()}
    assert len(rows) == len(cases)
    for i, (_, ok, expected) in enumerate(cases):
        row = rows[i]
        assert (row.error is None) == ok, (cases[i][0], row.error)
        if ok:
            for name, value in expected.items():
                assert row[name] == value, (name, row[name], value)


def test_payload_generator_covers_both_outcomes():
    from hypothesis import find

    find(_payload(), lambda case: case[1])
    find(_payload(), lambda case: not case[1])
