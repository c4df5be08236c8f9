"""Small edge-case tables with nulls, duplicates, ties, hot keys and boundary values.

All data is synthetic, including the malformed messages.
"""

import random
import shutil
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from swipewatch.functions.rules import FIVE_FLAGS
from swipewatch.sources.tables import table_path
from tests.support import time_at, encode_payload

STATIC_TABLES = ("fx_rates", "model_versions", "tree_nodes")
DAY = 86_400

# User ids "0" and "1" collide with the partition ids used as join keys for hot-key rows.
USERS = ["hot"] * 6 + ["0", "1", "", "hot ", "HOT", "steady", "steady", "rare", None]
AMOUNTS = [None, 0.0, -12.5, 400.0, 400.01, 7000.0, 7000.01, 95_000.0]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"[]",
    b"{}",
    b"ping",
    b'{"user_id": "hot", "amou',
    b'{"amount": "12.5"}',
]


def write_tables(output_dir, sample_dir, empty=False):
    """Write all tables to ``output_dir``, taking schemas and static tables from ``sample_dir``."""
    for name in STATIC_TABLES:
        shutil.copyfile(table_path(sample_dir, name), table_path(output_dir, name))
    for name, rows in _make_tables(random.Random(7)).items():
        schema = pq.read_schema(table_path(sample_dir, name))
        pq.write_table(
            pa.Table.from_pylist([] if empty else rows, schema),
            table_path(output_dir, name),
            row_group_size=200,
        )


def _make_tables(draw):
    runs = [_make_run(draw, index) for index in range(120)]
    return {
        "card_transactions": _with_duplicates(
            draw, [_make_payment(draw) for _ in range(800)]
        ),
        "tx_messages": _make_messages(draw, _make_current_fields),
        "legacy_messages": _make_messages(draw, _make_legacy_fields),
        "landed_features": _with_duplicates(
            draw, [_make_landed_row(draw) for _ in range(500)]
        ),
        "stored_predictions": _with_duplicates(
            draw, [_make_prediction(draw) for _ in range(500)]
        ),
        "holdout_scores": _with_duplicates(
            draw, [_make_holdout_row(draw) for _ in range(600)]
        ),
        "tracking_runs": runs,
        "run_entries": _with_duplicates(
            draw, [_make_run_entry(draw) for _ in range(900)]
        ),
    }


def _with_duplicates(draw, rows):
    """Duplicate one row without nulls to fill a third of the table, plus 20 random rows."""
    non_null_row = next(row for row in rows if None not in row.values())
    all_rows = rows + [non_null_row] * (len(rows) // 2) + draw.sample(rows, 20)
    draw.shuffle(all_rows)
    return all_rows


def _make_timestamp(draw):
    """Return a nullable timestamp near an hour or five-minute boundary, often on a whole second."""
    boundary = draw.choice(
        [0, 0, 0, 300, 3_600, 14 * 3_600, 22 * 3_600, 3 * DAY, 9 * DAY]
    )
    seconds = (
        boundary + draw.randint(-25, 25) + draw.choice([0, 0, 0.000001, 0.5, 0.999999])
    )
    return None if draw.random() < 0.05 else time_at(seconds)


def _make_transaction_id(draw):
    return None if draw.random() < 0.05 else f"t{draw.randrange(400)}"


def _make_payment(draw):
    user = draw.choice(USERS)
    amount = (
        draw.choice(AMOUNTS) if draw.random() < 0.3 else draw.randrange(30_000) / 100
    )
    return {
        "transaction_id": _make_transaction_id(draw),
        "user_id": f"rare{draw.randrange(30)}" if user == "rare" else user,
        "amount": 0.1 if user == "steady" else amount,
        "currency": draw.choice(["USD", "USD", "EUR", "JPY", "CHF", "usd", "", None]),
        "country": draw.choice(["USA", "UK", "US", "SG", "SG", None]),
        "type": draw.choice(["purchase", "purchase ", "PURCHASE", "refund", None]),
        "merchant": draw.choice(
            ["Caf\u00e9", "Cafe\u0301", "", None, f"m{draw.randrange(200)}"]
        ),
        "timestamp_ts": _make_timestamp(draw),
    }


def _make_current_fields(draw, time):
    hours, zone = draw.choice([(0, "Z"), (0, ""), (8, "+08:00"), (-5, "-05:00")])
    return {
        "timestamp_utc": time and (time + timedelta(hours=hours)).isoformat() + zone
    }


def _make_legacy_fields(draw, time):
    return {
        "timestamp": time
        and f"{time:%Y-%m-%d %H:%M:%S.%f}"[: draw.choice([19, 21, 26, 26])]
    }


def _make_messages(draw, make_time_fields):
    payloads = MALFORMED_PAYLOADS * 3
    for payment in _with_duplicates(draw, [_make_payment(draw) for _ in range(400)]):
        fields = dict(payment)
        fields.update(make_time_fields(draw, fields.pop("timestamp_ts")))
        payloads.append(encode_payload(**fields))
    draw.shuffle(payloads)
    return [
        {
            "message_id": message_id,
            "value": payload,
            "broker_time": time_at(draw.choice([0, DAY, 3 * DAY]) + draw.randrange(40)),
        }
        for message_id, payload in enumerate(payloads)
    ]


def _make_landed_row(draw):
    row = _make_payment(draw)
    event_time = row.pop("timestamp_ts")
    flags = [draw.choice([0, 1]) for _ in range(2)] + [
        draw.choice([0, 1, None]) for _ in range(3)
    ]
    return row | {
        **dict(zip(FIVE_FLAGS, flags)),
        "event_time": event_time,
        "event_date": event_time and event_time.date(),
        "avg_amount_user": draw.choice(
            [None, -3.0, 0.0, 621.61, draw.uniform(1, 5_000)]
        ),
        "std_amount_user": draw.choice([None, 0.0, 621.61, draw.uniform(1, 5_000)]),
        "is_fraudulent": draw.choice([None, 0, *[int(flags.count(1) >= 3)] * 8]),
    }


def _make_prediction(draw):
    day = draw.choice([0, 1, 4, 5, 9])
    return {
        "transaction_id": _make_transaction_id(draw),
        "predicted_fraud": int(draw.random() < (0.3 if day in (1, 4, 9) else 0.01)),
        "fraud_probability": draw.choice([0.0, 0.5, 0.98, 1.0, draw.random()]),
        "inference_timestamp": 1_741_000_000 + day * DAY + draw.randrange(2),
        "run_date": time_at(day * DAY).date(),
    }


def _make_holdout_row(draw):
    model_id = draw.choice([1, 1, 1, 2, 3, 4, 5])
    labels = {3: [0, None], 4: [1], 5: [None]}.get(model_id, [0, 0, 0, 1, None])
    return {
        "transaction_id": _make_transaction_id(draw),
        "model_id": model_id,
        "label": draw.choice(labels),
        "score": draw.choice(
            [0.0, 0.5, 0.98, 1.0, draw.random(), 1 - draw.random() * 1e-5]
        ),
    }


def _make_run(draw, index):
    return {
        "run_id": f"{draw.choice('rR')}{index}",
        "experiment": draw.choice(["main", "main", "main", "Main", ""]),
        "status": draw.choice(
            ["FINISHED", "FINISHED", "FINISHED", "FAILED", "RUNNING"]
        ),
        "lifecycle": draw.choice(["active"] * 6 + ["deleted", "Active"]),
        "start_time": time_at(draw.randrange(5)),
    }


def _make_run_entry(draw):
    keys = [
        "model_type",
        "precision",
        "recall",
        "f1_score",
        "f1_score",
        "roc_auc",
        "F1_SCORE",
    ]
    return {
        "run_id": f"{draw.choice('rR')}{draw.randrange(130)}",
        "kind": draw.choice(["param", "metric", "metric"]),
        "entry_key": draw.choice(keys),
        "text_value": draw.choice([None, "logistic", "trees"]),
        "number_value": draw.choice([None, 0.25, 0.5, 0.75, draw.random()]),
        "logged_at": time_at(draw.randrange(2)),
    }
