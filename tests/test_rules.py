"""Tests for risk rule boundary conditions, user baselines and currency conversion."""

from statistics import fmean, stdev

import pytest
from pyspark.sql import functions as F

from swipewatch.operators import baselines, currency, risk
from swipewatch.operators.currency import DollarRates
from swipewatch.sources.tables import SCHEMAS, create_small_df
from tests.support import time_at, read_table_rows, collect_sorted


def make_payment(
    user="u", amount=10.0, currency="USD", country="USA", merchant="m", second=0
):
    return (
        None,
        user,
        amount,
        currency,
        country,
        "purchase",
        merchant,
        time_at(second),
    )


def create_payments_df(spark, payments):
    return create_small_df(spark, payments, SCHEMAS["card_transactions"])


def flagged(spark, payments):
    return risk.with_five_flags(
        create_payments_df(spark, payments), "timestamp_ts", DollarRates.default(spark)
    )


def test_high_value_flag_requires_usd_amount_strictly_above_threshold(spark):
    amounts = [
        (7000.0, "USD"),
        (7000.01, "USD"),
        (5700.0, "GBP"),
        (9e5, "JPY"),
        (7001.0, "CHF"),
    ]
    df = flagged(
        spark, [make_payment(amount=amount, currency=ccy) for amount, ccy in amounts]
    )
    assert collect_sorted(df.filter("is_high_value = 1"), "amount") == [
        (5700.0,),
        (7000.01,),
        (7001.0,),
    ]


def test_foreign_flag_requires_non_null_foreign_currency_and_country(spark):
    foreign = [("EUR", "DE"), ("usd", "US")]
    non_foreign = [("EUR", "UK"), ("USD", "DE"), (None, "DE"), ("EUR", None)]
    df = flagged(
        spark,
        [
            make_payment(currency=ccy, country=country)
            for ccy, country in foreign + non_foreign
        ],
    )
    assert (
        collect_sorted(df.filter("is_foreign_tx = 1"), "currency", "country") == foreign
    )


def test_amount_anomaly_requires_at_least_eleven_payments(spark):
    outliers = [make_payment("ten", 1e6), make_payment("eleven", 1e6)]
    df = flagged(
        spark, [make_payment("ten")] * 9 + [make_payment("eleven")] * 10 + outliers
    )
    assert collect_sorted(df.filter("is_amount_anomaly = 1"), "user_id", "amount") == [
        ("eleven", 1e6)
    ]


def test_identical_amounts_have_exact_mean_and_zero_stddev(strained):
    df = flagged(
        strained, [make_payment("few", 0.1)] * 6 + [make_payment("many", 0.7)] * 90
    )
    stats_df = df.select(
        "avg_amount_user", "std_amount_user", "is_amount_anomaly"
    ).distinct()
    assert collect_sorted(stats_df) == [(0.1, 0.0, 0), (0.7, 0.0, 0)]


def test_fraud_label_requires_four_flags_and_is_null_without_user_or_timestamp(spark):
    risky_fields = {"amount": 9e3, "currency": "EUR", "country": "DE"}
    payments = [
        make_payment(merchant="new", **risky_fields),
        *[make_payment(merchant="known", **risky_fields)] * 2,
        make_payment(merchant="no time", second=None, **risky_fields),
        make_payment(merchant="no user", user=None, **risky_fields),
    ]
    assert collect_sorted(
        flagged(spark, payments), "merchant", "flag_score", "is_fraudulent"
    ) == [
        ("known", 3, 0),
        ("known", 3, 0),
        ("new", 4, 1),
        ("no time", None, None),
        ("no user", None, None),
    ]


def test_default_rates_match_sample_table(data_dir):
    sample_rates = {
        row["currency"]: row["rate"] for row in read_table_rows(data_dir, "fx_rates")
    }
    assert sample_rates == currency.DEFAULT_RATES


@pytest.mark.parametrize("size", [0, 3, currency.MAX_INLINE_RATES + 1])
def test_usd_conversion_is_consistent_across_rate_table_sizes(strained, size):
    rates_df = create_small_df(
        strained, [(f"C{n}", n + 2.0) for n in range(size)], SCHEMAS["fx_rates"]
    )
    payments = [make_payment(currency=ccy) for ccy in ["C1"] * 50 + ["c1", None]]
    converted_df = DollarRates(rates_df).convert(create_payments_df(strained, payments))
    expected_c1_row = ("C1", True, 30.0) if size else ("C1", False, 10.0)
    expected = [(None, False, 10.0), *[expected_c1_row] * 50, ("c1", False, 10.0)]
    assert (
        collect_sorted(converted_df, "currency", "rate_known", "amount_usd") == expected
    )


def test_merge_profiles_is_numerically_stable_for_large_amounts(spark):
    def build_profile(amounts):
        payments_df = create_payments_df(
            spark, [make_payment(amount=amount) for amount in amounts]
        )
        return baselines.build_amount_profiles(
            payments_df, [F.max("timestamp_ts").alias("last_paid_at")]
        )

    amounts = [1e9 + i / 4 for i in range(9)]
    profiles_df = (
        build_profile(amounts[:1])
        .union(build_profile([None]))
        .union(build_profile(amounts[1:]))
    )
    merged = baselines.merge_profiles(profiles_df).first()
    assert (merged.tx_count, merged.amount_count) == (10, 9)
    assert merged.avg_amount_user == pytest.approx(fmean(amounts), rel=1e-15)
    assert merged.std_amount_user == pytest.approx(stdev(amounts), rel=1e-6)
