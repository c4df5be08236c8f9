"""Decode binary JSON payment messages into typed columns.

Malformed messages never fail a job. Only top-level fields with exactly matching names are read, and
duplicate keys resolve to the last value. A missing or unparseable field becomes null without
affecting the others. If the payload is not exactly one complete JSON object, every field is null.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    size,
    substr,
    try_validate_utf8,
    when,
)

from swipewatch.functions import clock
from swipewatch.functions.fence import with_columns_no_pushdown

LEGACY_FIELDS = ("transaction_id", "user_id", "amount", "currency", "country", "type")
PAYMENT_FIELDS = (*LEGACY_FIELDS, "merchant")

# Timestamp patterns for the current and legacy message formats.
_ISO_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_OFFSET = r"[+-]\d\d:\d\d"
_LEGACY_TIME = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{1,6}"

# Producers cannot predict this random token, so any occurrence was inserted by this module.
_ENVELOPE_SENTINEL = f"s{uuid.uuid4().hex}"

# Matches from the end of the previous match to the next numeric value, skipping string literals.
_NEXT_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def decode_payments(
    messages: DataFrame, fields: Sequence[str] = PAYMENT_FIELDS
) -> DataFrame:
    """Decode current-format messages, adding ``fields``, ``timestamp_utc`` and ``well_formed``.

    Timestamps are ISO 8601. Those with an offset are converted to UTC; the rest are read as UTC.
    """
    raw_timestamp = col("timestamp_utc")
    parsed_as_utc = btrim(raw_timestamp, lit("Z")).try_cast("timestamp_ntz")
    converted_to_utc = clock.to_utc_ntz(raw_timestamp.try_cast("timestamp_ltz"))
    timestamp = when(
        _matches_fully(raw_timestamp, _ISO_TIME + "Z?"), parsed_as_utc
    ).when(_matches_fully(raw_timestamp, _ISO_TIME + _OFFSET), converted_to_utc)
    return _decode(messages, [*fields, "timestamp_utc"], {"timestamp_utc": timestamp})


def decode_legacy_payments(
    messages: DataFrame, fields: Sequence[str] = LEGACY_FIELDS
) -> DataFrame:
    """Decode legacy messages, adding ``fields``, the timestamp columns and ``well_formed``.

    ``timestamp_text`` is the raw timestamp. ``timestamp_ts`` is that value parsed as
    ``yyyy-MM-dd HH:mm:ss.SSSSSS`` with one to six fractional digits.
    """
    raw_timestamp = col("timestamp")
    timestamp = when(
        _matches_fully(raw_timestamp, _LEGACY_TIME), raw_timestamp
    ).try_cast("timestamp_ntz")
    decoded = _decode(messages, [*fields, "timestamp"], {"timestamp_ts": timestamp})
    return decoded.withColumnRenamed("timestamp", "timestamp_text")


def rejection_reason() -> Column:
    """Return the rejection reason for a row from :func:`decode_payments`, or null if valid."""
    return (
        when(col("value").isNull() | (octet_length("value") == 0), "empty")
        .when(~col("well_formed"), "malformed")
        .when(col("transaction_id").isNull(), "no_transaction_id")
        .when(col("user_id").isNull(), "no_user_id")
        .when(col("amount").isNull(), "no_amount")
        .when(col("timestamp_utc").isNull(), "no_timestamp")
    )


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _decode(
    messages: DataFrame, fields: Sequence[str], derived_columns: dict[str, Column]
) -> DataFrame:
    """Extract the JSON fields of ``value`` as columns and compute ``derived_columns`` from them."""
    elements = col("_envelope")[_ENVELOPE_SENTINEL]
    body = col("_body")
    has_sentinel = (size(elements) == 2) & get(elements, 1)[_ENVELOPE_SENTINEL]
    is_well_formed = has_sentinel & col("_envelope.damage").isNull()
    field_columns = [
        (_number if name == "amount" else _field_as_string)(body[name]).alias(name)
        for name in fields
    ]
    parsed = (
        messages.withColumn("_envelope", _parse_in_envelope(col("value"), fields))
        .withColumn("_body", when(is_well_formed, get(elements, 0)))
        .select(
            *messages.columns, *field_columns, body.isNotNull().alias("well_formed")
        )
    )
    columns = {name: col(name) for name in (*fields, "well_formed")}
    return with_columns_no_pushdown(parsed, columns | derived_columns)


def _parse_in_envelope(payload: Column, fields: Sequence[str]) -> Column:
    """Parse ``payload`` inside a JSON envelope holding the array ``[payload, sentinel]``.

    ``from_json`` ignores anything after the first object. Inside the envelope, trailing content
    either corrupts the record or displaces the sentinel. Every field is read as a string, which
    accepts any JSON value, so a corrupt record always means a syntax error, never a type mismatch.
    Numbers are first rewritten as sentinel-prefixed strings, which distinguishes them from real
    strings and stops Spark from reformatting them.
    """
    valid_utf8 = try_validate_utf8(payload.cast("string"))
    tagged_json = regexp_replace(
        valid_utf8, _NEXT_NUMBER, f'$1"{_ENVELOPE_SENTINEL}$2"'
    )
    fields_ddl = ", ".join(f"{name}: string" for name in fields)
    return from_json(
        concat(
            lit(f'{{"{_ENVELOPE_SENTINEL}":['),
            tagged_json,
            lit(f',{{"{_ENVELOPE_SENTINEL}":true}}]}}'),
        ),
        f"{_ENVELOPE_SENTINEL} array<struct<{fields_ddl}, {_ENVELOPE_SENTINEL}: boolean>>, damage string",
        _STRICT_JSON_OPTIONS,
    )


def _field_as_string(field: Column) -> Column:
    """Return strings unchanged and other values as JSON, preserving original number formatting."""
    untagged = regexp_replace(field, f'"?{_ENVELOPE_SENTINEL}([^"]++)"?', "$1")
    return when(field.contains(_ENVELOPE_SENTINEL), untagged).otherwise(field)


def _number(field: Column) -> Column:
    """Cast a JSON number to double, returning null on overflow or for any other JSON type."""
    number = substr(field, lit(len(_ENVELOPE_SENTINEL) + 1)).try_cast("double")
    return when(
        field.startswith(_ENVELOPE_SENTINEL) & (F.abs(number) < float("inf")), number
    )
