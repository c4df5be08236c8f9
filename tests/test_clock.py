"""Test that timestamp arithmetic matches Python's regardless of the session time zone."""

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col

from swipewatch.functions import clock
from swipewatch.sources.tables import create_small_df

EPOCH = datetime(1970, 1, 1)
TIMESTAMPS = [
    EPOCH,
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(1975, 6, 1, 12),
    datetime(2025, 3, 9, 2, 30, 4, 999_999),
    datetime(2025, 3, 30, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime(2999, 12, 31, 23, 59, 59, 1),
]


def evaluate_expression(spark, expression):
    df = create_small_df(spark, [(time,) for time in TIMESTAMPS], "time timestamp_ntz")
    return [row[0] for row in df.select(expression(col("time"))).collect()]


def test_epoch_units_round_down(strained):
    second = timedelta(seconds=1)
    microsecond = timedelta(microseconds=1)
    assert evaluate_expression(strained, clock.epoch_second) == [
        (t - EPOCH) // second for t in TIMESTAMPS
    ]
    assert evaluate_expression(strained, clock.epoch_micros) == [
        (t - EPOCH) // microsecond for t in TIMESTAMPS
    ]


@pytest.mark.parametrize("seconds", [5, 300, 86_400])
def test_windows_are_aligned_to_the_epoch(strained, seconds):
    window_starts = evaluate_expression(
        strained, lambda time: clock.window_start(time, seconds)
    )
    assert window_starts == [
        time - (time - EPOCH) % timedelta(seconds=seconds) for time in TIMESTAMPS
    ]


@pytest.mark.parametrize("zone", [clock.LOCAL_ZONE, "Europe/Berlin"])
def test_utc_to_local_applies_date_specific_offset_once(strained, zone):
    expected = [
        time.replace(tzinfo=timezone.utc)
        .astimezone(ZoneInfo(zone))
        .replace(tzinfo=None)
        for time in TIMESTAMPS
    ]
    assert (
        evaluate_expression(strained, lambda time: clock.utc_to_local(time, zone))
        == expected
    )
