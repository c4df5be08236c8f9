"""Test message decoding. The malformed messages are synthetic."""

import json
import random
from datetime import datetime

import pytest

from swipewatch.sources import messages
from tests.support import make_messages_df, encode_payload

NOON = datetime(2025, 3, 31, 12)

MALFORMED_MESSAGES = [
    None,
    b"",
    b" ",
    b"null",
    b"17",
    b'"text"',
    b"heartbeat",
    b"[]",
    b'[{"user_id": "u"}]',
    b'{"user_id": "u"',
    b'{"user_id": "u", "amount": 1',
    b'{"user_id": "u",}',
    b'{"user_id": "u"} and more',
    b'{"user_id": "u"}{"user_id": "v"}',
    b'{"user_id": "u"},{"user_id": "v"}',
    b'{"user_id": "u"}]}',
    b'{"user_id": "u"}],"x":[',
    b'{"user_id": "u"}],"body":[{"user_id": "other"}',
    b'{"user_id": "u"},{}]}',
    b'{"user_id": "u", 1: 2}',
    b"{'user_id': 'u'}",
    b'{"user_id": "u", "amount": NaN}',
    b'{"user_id": "\xff"}',
    b'{"user_id": 01.5}',
    b'{"user_id": 1' + b".1" * 20_000 + b"}",
]

FIELD_CASES = [
    (b'{"user_id": "a", "user_id": "b"}', "user_id", "b"),
    (b'{"user_id": "a", "user_id": null}', "user_id", None),
    (b'{"User_Id": "a"}', "user_id", None),
    (b'{"fee": {"user_id": "a"}}', "user_id", None),
    (b' \n{"user_id" : " a "}\n', "user_id", " a "),
    (b'{"user_id": ""}', "user_id", ""),
    (b'{"user_id": 1007}', "user_id", "1007"),
    (b'{"user_id": 1.50}', "user_id", "1.50"),
    (b'{"user_id"  :  1e3}', "user_id", "1e3"),
    (b'{"user_id": -0}', "user_id", "-0"),
    (b'{"user_id": true}', "user_id", "true"),
    (b'{"user_id": [1,2]}', "user_id", "[1,2]"),
    (b'{"user_id": {"type":1}}', "user_id", '{"type":1}'),
    (b'{"user_id":{"type":1.5}}', "user_id", '{"type":1.5}'),
    (b'{"user_id": [1.50,"2.50",-0]}', "user_id", '[1.50,"2.50",-0]'),
    (b'{"user_id"' + b" " * 9 + b":\n1.50\t}", "user_id", "1.50"),
    (b'{"user_id": ":1.50,"}', "user_id", ":1.50,"),
    (b'{"fee": ' + b"9" * 1_200 + b', "user_id": "a"}', "user_id", "a"),
    (b'{"fee": [' + b'"\\n",' * 50_000 + b'0], "amount": 2}', "amount", 2.0),
    (b'{"amount": {"a":1,"a":2}, "user_id": "a"}', "user_id", "a"),
    (rb'{"\u0061mount": 3}', "amount", 3.0),
    (encode_payload(merchant='Café "Nord"\n'), "merchant", 'Café "Nord"\n'),
    (rb'{"merchant": "x \"type\":1.5"}', "merchant", 'x "type":1.5'),
    (encode_payload(merchant="m" * 50_000), "merchant", "m" * 50_000),
    (b'{"amount": 12}', "amount", 12.0),
    (b'{"amount": -1.25e2}', "amount", -125.0),
    (b'{"amount": 0.30000000000000004}', "amount", 0.1 + 0.2),
    (b'{"amount": "12.5"}', "amount", None),
    (b'{"amount": "NaN"}', "amount", None),
    (b'{"amount": 1e999}', "amount", None),
    (b'{"amount": true}', "amount", None),
    (b'{"amount": 1, "amount": "x"}', "amount", None),
    (b'{"amount": "x", "amount": 2}', "amount", 2.0),
    (b'{"amount": {"value": 1}, "user_id": "a"}', "user_id", "a"),
    (b'{"timestamp_utc": "soon", "user_id": "a"}', "user_id", "a"),
]

CURRENT_FORMAT_TIMESTAMPS = {
    "2025-03-31T12:00:00": NOON,
    "2025-03-31T12:00:00Z": NOON,
    "2025-03-31T20:00:00+08:00": NOON,
    "2025-03-31T06:30:00.25-05:30": NOON.replace(microsecond=250_000),
    "2025-03-31T12:00:00.123456789Z": NOON.replace(microsecond=123_456),
    "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    "2025-02-30T12:00:00Z": None,
    "2025-03-31T25:00:00Z": None,
    "2025-03-31T12:00:00+99:00": None,
    "2025-03-31 12:00:00": None,
    "2025-03-31T12:00:00Z\n": None,
    "2025-03-31": None,
    "now": None,
    1743422400: None,
}

LEGACY_FORMAT_TIMESTAMPS = {
    "2025-03-31 12:00:00.0": NOON,
    "2025-03-31 12:00:00.25": NOON.replace(microsecond=250_000),
    "2025-03-31 12:00:00.000001": NOON.replace(microsecond=1),
    "2025-03-09 02:30:00.0": datetime(2025, 3, 9, 2, 30),
    "2025-03-31 12:00:00": None,
    "2025-03-31 12:00:00.1234567": None,
    "2025-03-31T12:00:00.5": None,
    "2025-02-30 12:00:00.5": None,
    "": None,
}


def decoded(spark, values, decode=messages.decode_payments):
    return sorted(
        decode(make_messages_df(spark, values)).collect(),
        key=lambda row: row.message_id,
    )


def test_malformed_messages_decode_to_null_fields(spark):
    for value, row in zip(
        MALFORMED_MESSAGES, decoded(spark, MALFORMED_MESSAGES), strict=True
    ):
        assert not row.well_formed, value
        assert {row[name] for name in (*messages.PAYMENT_FIELDS, "timestamp_utc")} == {
            None
        }, value


def test_fields_are_parsed_independently(spark):
    rows = decoded(spark, [value for value, _, _ in FIELD_CASES])
    for (value, name, expected), row in zip(FIELD_CASES, rows, strict=True):
        assert (row.well_formed, row[name]) == (True, expected), value


def test_truncated_messages_are_malformed(spark):
    payload = json.dumps(
        {"user_id": "u", "fee": {"parts": [1, {"a": "]}"}]}, "amount": 1.5}
    ).encode()
    rows = decoded(spark, [payload[:length] for length in range(len(payload) + 1)])
    assert [row.well_formed for row in rows] == [False] * len(payload) + [True]


def test_decoding_fuzzed_messages_matches_python_json(spark):
    rng = random.Random(2)
    payload = encode_payload(user_id="u 7", fee=[1.5, {"amount": 2}], amount=10.25)

    def mutate_payload():
        position = rng.randrange(len(payload))
        new_byte = bytes([rng.choice(b'"\\{}[],:09.e-+ \n\xc3')])
        return (
            payload[:position]
            + new_byte * rng.randrange(2)
            + payload[position + rng.randrange(2) :]
        )

    def parse_with_python(value):
        try:
            fields = json.loads(value.decode())
        except ValueError:
            return False, None, None
        return True, fields.get("user_id"), fields.get("amount")

    for row in decoded(spark, [mutate_payload() for _ in range(5_000)]):
        assert (row.well_formed, row.user_id, row.amount) == parse_with_python(
            row.value
        ), row.value


def test_current_format_timestamps_parse_to_utc_in_any_session_time_zone(strained):
    rows = decoded(
        strained,
        [encode_payload(timestamp_utc=text) for text in CURRENT_FORMAT_TIMESTAMPS],
    )
    assert (
        dict(zip(CURRENT_FORMAT_TIMESTAMPS, (row.timestamp_utc for row in rows)))
        == CURRENT_FORMAT_TIMESTAMPS
    )


def test_legacy_timestamps_require_exact_format_and_preserve_raw_text(strained):
    values = [encode_payload(timestamp=text) for text in LEGACY_FORMAT_TIMESTAMPS]
    rows = decoded(strained, values, messages.decode_legacy_payments)
    assert {
        row.timestamp_text: row.timestamp_ts for row in rows
    } == LEGACY_FORMAT_TIMESTAMPS


@pytest.mark.parametrize(
    ("value", "reason"),
    [
        (None, "empty"),
        (b" ", "malformed"),
        (b"{}", "no_transaction_id"),
        (encode_payload(transaction_id=""), "no_user_id"),
        (encode_payload(transaction_id="t", user_id="u", amount="1"), "no_amount"),
        (b'{"transaction_id":"t","user_id":"u","amount":{"a":1,"a":2}}', "no_amount"),
        (encode_payload(transaction_id="t", user_id="u", amount=0), "no_timestamp"),
        (
            encode_payload(
                transaction_id="t",
                user_id="u",
                amount=0,
                timestamp_utc=NOON.isoformat(),
            ),
            None,
        ),
    ],
)
def test_rejection_reason_is_first_failed_check(spark, value, reason):
    payments_df = messages.decode_payments(make_messages_df(spark, [value]))
    assert payments_df.select(messages.rejection_reason()).first()[0] == reason
