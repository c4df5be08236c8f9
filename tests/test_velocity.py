"""Tests comparing window counts with brute-force counts for payments near time block boundaries."""

import random
from dataclasses import replace
from math import floor

import pytest

from swipewatch.functions.rules import SHORT_VELOCITY_LIMIT
from swipewatch.operators import velocity
from swipewatch.sources.tables import create_small_df
from tests.support import time_at, to_sorted_tuples, collect_sorted


def generate_payments():
    rng = random.Random(3)
    payments = [
        (
            rng.choice(["hot", "hot", "hot", "other", "rare", None]),
            rng.choice([0, 300, 3_600])
            + rng.randint(-30, 30)
            + rng.choice([0, 0, 0.25]),
        )
        for _ in range(300)
    ]
    return payments + [("hot", 3_599)] * 60 + [("hot", None)] * 50 + [(None, None)]


PAYMENTS = generate_payments()


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


def create_payments_df(spark, payments=tuple(PAYMENTS)):
    rows = [(user, time_at(second)) for user, second in payments]
    return create_small_df(spark, rows, "user_id string, time timestamp_ntz")


def get_payment_times(user):
    return [
        second
        for payment_user, second in PAYMENTS
        if payment_user == user and second is not None
    ]


def count_payments_in_window(user, start, length):
    return sum(start <= second < start + length for second in get_payment_times(user))


@pytest.mark.parametrize("length", [1, 5, 8])
def test_payment_is_assigned_to_every_sliding_window_containing_it(session, length):
    expected = []
    for user, second in PAYMENTS:
        if user is None or second is None:
            expected.append((user, time_at(second), None, 1))
            continue
        for start in range(floor(second) - length + 1, floor(second) + 1):
            expected.append(
                (
                    user,
                    time_at(second),
                    time_at(start),
                    count_payments_in_window(user, start, length),
                )
            )
    windowed_df = velocity.with_sliding_windows(
        create_payments_df(session), "time", length, "count"
    )
    assert collect_sorted(windowed_df) == to_sorted_tuples(expected)


@pytest.mark.parametrize("length", [7, 300, 2 * velocity.BLOCK_SECONDS])
def test_rolling_count_includes_upper_bound_and_excludes_lower_bound(session, length):
    def get_expected_count(user, second):
        if user is None or second is None:
            return 0
        return sum(
            second - length < payment_time <= second
            for payment_time in get_payment_times(user)
        )

    expected = [
        (user, time_at(second), get_expected_count(user, second))
        for user, second in PAYMENTS
    ]
    counts_df = velocity.with_rolling_count(
        create_payments_df(session), "time", length, "count"
    )
    assert collect_sorted(counts_df) == to_sorted_tuples(expected)


def test_boundary_payment_also_joins_preceding_window_if_non_empty(spark):
    payments_df = create_payments_df(spark, [("u", 1), ("u", 4), ("u", 5), ("v", 5)])
    windowed_df = velocity.with_closed_window_counts(payments_df, "time", 5, "count")
    assert collect_sorted(windowed_df) == [
        ("u", time_at(1), time_at(0), 2),
        ("u", time_at(4), time_at(0), 2),
        ("u", time_at(5), time_at(0), 2),
        ("u", time_at(5), time_at(5), 1),
        ("v", time_at(5), time_at(5), 1),
    ]


def test_sliding_window_detects_burst_split_across_fixed_windows(spark):
    peaks_df = velocity.with_peak_count(
        create_payments_df(spark, [("u", 3), ("u", 4), ("u", 5)]), "time", 5
    )
    assert collect_sorted(peaks_df, "peak_count", "fixed_count") == [
        (3, 1),
        (3, 2),
        (3, 2),
    ]


def test_burst_episode_spans_multiple_blocks(spark):
    end = 3 * velocity.BLOCK_SECONDS
    payments_df = create_payments_df(
        spark, [("u", second) for second in range(0, end + 1, 4)]
    )
    episodes_df = velocity.find_burst_episodes(
        payments_df, "time", replace(SHORT_VELOCITY_LIMIT, max_payments=1)
    )
    assert collect_sorted(episodes_df) == [
        ("u", time_at(0), time_at(end + 1), end // 4, 2, end // 4 + 1)
    ]


@pytest.mark.parametrize(("gap", "episodes"), [(9, 1), (10, 2)])
def test_bursts_merge_only_when_windows_are_contiguous(spark, gap, episodes):
    burst_starts = range(velocity.BLOCK_SECONDS - 16, velocity.BLOCK_SECONDS + 6)
    payments = [
        (str(start), start + offset) for start in burst_starts for offset in (0, gap)
    ] * 3
    counts_df = (
        velocity.find_burst_episodes(create_payments_df(spark, payments), "time")
        .groupBy("user_id")
        .count()
    )
    assert collect_sorted(counts_df) == [
        (str(start), episodes) for start in burst_starts
    ]
