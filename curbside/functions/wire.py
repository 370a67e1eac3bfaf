"""JSON codecs for topic payloads, as column expressions.

Two readers exist because the system has two kinds of consumer:

* the archive parses *leniently* (``parse_messages``): exact key names,
  missing keys become null, and a payload that cannot be read against the
  schema becomes a row of 17 nulls, so the archive never loses a record;
* the router and notifier decode *strictly* (``decode_messages``): every
  field must be present, non-null and of the right JSON type, a second
  spelling of nine keys is accepted, and a failing record carries an
  ``error`` text so it can be set aside instead of stopping the stream.

Both run inside the JVM (``from_json`` into typed and VARIANT fields), so they
keep whole-stage code generation and work the same in batch and streaming.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.schema import (
    ALTERNATE_SPELLINGS,
    CAMEL_LAYOUT,
    MESSAGE_COLUMNS,
    MESSAGE_FIELDS,
    MESSAGE_SCHEMA,
)

_CORRUPT = "_corrupt_record"

_LENIENT_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField(_CORRUPT, T.StringType())])

# The parse mode is always passed explicitly: without it Catalyst may prune the
# parse schema to the fields a query reads, and a wrongly typed field that is
# not read would then no longer mark the record as corrupt.
_LENIENT_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowNonNumericNumbers": "false",
}

# Every accepted key, each wire name followed by its alternate spelling.
_SPELLINGS = [
    spelling
    for name, _ in MESSAGE_FIELDS
    for spelling in (name, ALTERNATE_SPELLINGS.get(name))
    if spelling is not None
]

_WIRE_NAME = {alternate: name for name, alternate in ALTERNATE_SPELLINGS.items()}

# Keys read as VARIANT: every spelling of a string field (to see that it holds
# a JSON string) and the wire names of fields with two spellings (to see that
# the key is present, even as null, so that it wins over the other spelling).
_VARIANT_KEYS = [
    k
    for k in _SPELLINGS
    if isinstance(dict(MESSAGE_FIELDS)[_WIRE_NAME.get(k, k)], T.StringType) or k in ALTERNATE_SPELLINGS
]

# Spark reads the first JSON value of a text and ignores what follows. The strict passes therefore wrap
# the payload, one as the only element of an array, the other as a field followed by another: no text
# but a single value fits in both places.
_VARIANT_SCHEMA = T.StructType(
    [
        T.StructField("m", T.ArrayType(T.StructType([T.StructField(k, T.VariantType()) for k in _VARIANT_KEYS]))),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

_STRICT_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}
_TYPED_OPTIONS = {**_LENIENT_OPTIONS, "allowSingleQuotes": "false"}

# Every key with the type of the message field it stands for.
_TYPED_SCHEMA = T.StructType(
    [
        T.StructField("m", T.StructType([T.StructField(k, dict(MESSAGE_FIELDS)[_WIRE_NAME.get(k, k)]) for k in _SPELLINGS])),
        T.StructField("end", T.IntegerType()),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

_JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}


def _keep(keep: Iterable[str]) -> list[Column]:
    return [F.col(c) for c in keep]


def parse_messages(records: DataFrame, value: str = "value", keep: Iterable[str] = ()) -> DataFrame:
    """Parse each payload leniently into the 17 message columns.

    Keys match exactly (case included), a missing key or JSON null gives
    null, extra keys are ignored. A null, empty, truncated or non-object
    payload, or a numeric field holding a non-number, gives 17 nulls: Spark
    keeps the fields it could read, so they are blanked when the record is
    flagged corrupt. Text after the first object is ignored, and single-quoted
    text is read: the archive keeps whatever can be recovered. ``keep`` names input columns to carry along.
    """
    keep = list(keep)
    # Parsed behind a one-element explode, an optimizer barrier: a filter on a
    # parsed field is not pushed below it with the parse inlined, so every
    # payload is parsed once.
    parsed = records.select(
        *_keep(keep), F.from_json(F.col(value), _LENIENT_SCHEMA, _LENIENT_OPTIONS).alias("_parsed")
    ).select(*_keep(keep), F.explode(F.array("_parsed")).alias("_m"))
    readable = F.col(f"_m.{_CORRUPT}").isNull()
    return parsed.select(
        *_keep(keep), *[F.when(readable, F.col(f"_m.{name}")).alias(name) for name in MESSAGE_COLUMNS]
    )


def lenient_parse_failed(value: Column) -> Column:
    """True when a payload cannot be read at all against the message schema:
    null, empty, not a JSON object, truncated, or a numeric field holding a
    non-number. Such a record archives as 17 nulls."""
    m = F.from_json(value, _LENIENT_SCHEMA, _LENIENT_OPTIONS)
    return m.isNull() | m.getField(_CORRUPT).isNotNull()


def _field_kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.IntegerType):
        return "integer"
    if isinstance(dtype, T.DoubleType):
        return "number"
    return "string"


def decode_messages(records: DataFrame, value: str = "value", keep: Iterable[str] = ()) -> DataFrame:
    """Strictly decode each payload; adds the 17 message columns and ``error``.

    A record decodes when its payload is one JSON object holding all 17
    fields, non-null and of the right JSON type: integers (in 32-bit range)
    for integer fields, any number for double fields, strings for string
    fields. ``droneId``, ``violationCode`` and snake-case vehicle names are
    accepted too; when both spellings are present the wire spelling wins. A
    decoded row has ``error`` null; otherwise its fields are null and
    ``error`` names every problem found.
    """
    keep = list(keep)
    payload = F.col(value)
    # Two Jackson passes over the payload: one keeps some keys as VARIANT
    # (which spelling is present, and the exact JSON type of string fields),
    # the other reads every key with its message type (integers must be JSON
    # integers in range, doubles any JSON number; doubles are rounded
    # correctly and keep the sign of zero).
    staged = records.select(
        *_keep(keep),
        payload.alias("_value"),
        F.from_json(F.concat(F.lit('{"m":['), payload, F.lit("]}")), _VARIANT_SCHEMA, _STRICT_OPTIONS).alias("_a"),
        F.from_json(F.concat(F.lit('{"m":'), payload, F.lit(',"end":1}')), _TYPED_SCHEMA, _TYPED_OPTIONS).alias("_b"),
    ).select(
        *_keep(keep),
        "_value",
        F.get("_a.m", F.lit(0)).alias("_v"),
        F.col("_b.m").alias("_t"),
        (F.col(f"_a.{_CORRUPT}").isNull() & (F.size("_a.m") == 1) & (F.col("_b.end") == 1)).alias("_single"),
    )

    valid, typed, problems = [], [], []
    for name, dtype in MESSAGE_FIELDS:
        alternate = ALTERNATE_SPELLINGS.get(name)
        if alternate is None:
            value_col = F.col(f"_t.{name}")
        else:
            # The wire spelling wins whenever its key is present, even as null.
            wire_present = F.col(f"_v.{name}").isNotNull()
            value_col = F.when(wire_present, F.col(f"_t.{name}")).otherwise(F.col(f"_t.{alternate}"))
        ok = value_col.isNotNull()
        if isinstance(dtype, T.StringType):
            raw = F.col(f"_v.{name}")
            if alternate is not None:
                raw = F.coalesce(raw, F.col(f"_v.{alternate}"))
            kind = F.schema_of_variant(raw)
            ok = ok & (kind == F.lit("STRING"))
            problem = (
                F.when(raw.isNull(), F.lit(f"missing field {name}"))
                .when(kind == F.lit("VOID"), F.lit(f"null field {name}"))
                .when(~ok, F.lit(f"field {name} is not a JSON string"))
            )
        else:
            # The typed read is null when the key is missing, null or not a
            # JSON integer in range (number, for doubles).
            problem = F.when(~ok, F.lit(f"field {name} is missing, null or not a JSON {_field_kind(dtype)}"))
        valid.append(ok)
        typed.append((name, value_col))
        problems.append(problem)

    all_valid = valid[0]
    for ok in valid[1:]:
        all_valid = all_valid & ok
    unreadable = F.col("_v").isNull() | ~F.coalesce("_single", F.lit(False))
    is_object = F.col("_value").rlike(r"^\s*\{")
    # The problem text is only built for records that fail.
    error = (
        F.when(F.col("_value").isNull(), F.lit("null value"))
        .when(F.trim(F.col("_value")) == "", F.lit("empty value"))
        .when(~is_object, F.lit("not a JSON object"))
        .when(unreadable, F.lit("malformed JSON"))
        .when(~all_valid, F.concat_ws("; ", *problems))
    )
    checked = staged.select(*_keep(keep), *[c.alias(f"_y_{n}") for n, c in typed], error.alias("_error"))
    # The one-element explode is an optimizer barrier: filters on ``error``
    # (or on fields derived from it) are evaluated above it instead of being
    # pushed down with the whole check inlined, so each payload is parsed and
    # checked once per row. The check itself stays in the projection below,
    # where it is compiled with shared subexpressions.
    fields = [f"_y_{n}" for n, _ in MESSAGE_FIELDS]
    checked = checked.select(*_keep(keep), *fields, F.explode(F.array("_error")).alias("error"))
    ok = F.col("error").isNull()
    return checked.select(
        *_keep(keep),
        *[F.when(ok, F.col(f"_y_{name}")).alias(name) for name, _ in MESSAGE_FIELDS],
        F.col("error"),
    )


def wire_json(prefix: str = "") -> Column:
    """The 17 message columns as one JSON object in wire order, nulls kept."""
    return F.to_json(
        F.struct(*[F.col(f"{prefix}{name}").alias(name) for name in MESSAGE_COLUMNS]),
        _JSON_WRITE_OPTIONS,
    )


def camel_json() -> Column:
    """The message as JSON in the camel-case constructor layout, nulls kept."""
    return F.to_json(
        F.struct(*[F.col(src).alias(key) for key, src in CAMEL_LAYOUT]), _JSON_WRITE_OPTIONS
    )
