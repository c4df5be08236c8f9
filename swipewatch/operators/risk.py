"""Risk flags, scores and fraud labels under the three-flag and five-flag rule sets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from swipewatch.functions import clock
from swipewatch.functions.arithmetic import sum_columns, indicator, alias_columns
from swipewatch.functions.rules import (
    FIVE_FLAG_RULES,
    FIVE_FLAGS,
    THREE_FLAG_RULES,
    THREE_FLAGS,
    RiskRules,
)
from swipewatch.operators import baselines, velocity
from swipewatch.operators.currency import DollarRates
from swipewatch.operators.skew import with_group_aggregates

# Columns added by `with_five_flags`.
RISK_COLUMNS = (
    "amount_usd",
    "is_high_value",
    "is_foreign_tx",
    "tx_count_5s",
    "is_rapid_tx",
    "avg_amount_user",
    "std_amount_user",
    "merchant_count_user",
    "is_new_merchant",
    "is_amount_anomaly",
    "flag_score",
    "is_fraudulent",
)

# Batch durations in seconds, each an integer multiple of the next.
BATCH_DURATIONS = {"day": 86_400, "hour": 3_600, "minute": 60}


def with_local_time(
    payments: DataFrame, time: str, time_zone: str = clock.LOCAL_ZONE
) -> DataFrame:
    """Add local ``event_time`` and ``event_date`` from the UTC column ``time``."""
    local_time = clock.utc_to_local(col(time), time_zone)
    return payments.withColumns(
        {"event_time": local_time, "event_date": local_time.cast("date")}
    )


def with_five_flags(
    payments: DataFrame,
    time: str,
    rates: DollarRates,
    rules: RiskRules = FIVE_FLAG_RULES,
) -> DataFrame:
    """Add :data:`RISK_COLUMNS`, using per-user baselines computed from ``payments``.

    Results depend on batch size: an amount can only be three standard deviations above a mean that
    includes it if there are at least eleven amounts, so short batches flag few amount anomalies and
    many new merchants. If the user or timestamp is null, so are the velocity, score and label.
    """
    window_start = clock.window_start_seconds(col(time), rules.velocity.seconds)
    stats_df = with_group_aggregates(
        payments.withColumn("_window", window_start),
        ["user_id"],
        baselines.amount_aggregates(),
        finer={
            ("_window",): {"tx_count_5s": count("*")},
            ("merchant",): {"merchant_count_user": count("*")},
        },
    )
    flags = {
        "is_high_value": rules.is_high_value(col("amount_usd")),
        "is_foreign_tx": rules.is_foreign(),
        "is_rapid_tx": rules.velocity.exceeded_by(col("tx_count_5s")),
        "is_new_merchant": indicator(col("merchant_count_user") <= 1),
        "is_amount_anomaly": rules.is_anomaly(col("amount")),
    }
    score = sum_columns(map(col, FIVE_FLAGS))
    return (
        rates.convert(baselines.correct_constant_baseline(stats_df))
        .withColumns(flags)
        .withColumns(
            {"flag_score": score, "is_fraudulent": rules.is_fraud(score).cast("int")}
        )
        .select(*payments.columns, *RISK_COLUMNS)
    )


def with_three_flags(
    velocity_df: DataFrame, rules: RiskRules = THREE_FLAG_RULES
) -> DataFrame:
    """Add three flags, their score and a boolean label to payments that have ``tx_count_5s``."""
    is_rapid = rules.velocity.exceeded_by(col("tx_count_5s"))
    flags = {
        "is_high_value": rules.is_high_value(col("amount")),
        "is_foreign_tx": rules.is_foreign(),
        "is_rapid_tx": is_rapid,
        "is_rapid_tx_flag": is_rapid.cast("boolean"),
    }
    score = sum_columns(map(col, THREE_FLAGS))
    score_and_label = {"flag_score": score, "is_fraudulent": rules.is_fraud(score)}
    return velocity_df.withColumns(flags).withColumns(score_and_label)


def window_verdicts(
    payments: DataFrame, time: str, rules: RiskRules = THREE_FLAG_RULES
) -> DataFrame:
    """Apply the three-flag rules, returning one row per payment and sliding window containing it."""
    windowed_df = velocity.with_sliding_windows(
        payments, time, rules.velocity.seconds, "tx_count_5s"
    )
    return with_three_flags(windowed_df, rules)


def peak_verdicts(
    payments: DataFrame, time: str, rules: RiskRules = THREE_FLAG_RULES
) -> DataFrame:
    """Apply the three-flag rules once per payment, using its highest sliding-window count."""
    peak_df = velocity.with_peak_count(payments, time, rules.velocity.seconds).drop(
        "fixed_count"
    )
    return with_three_flags(
        peak_df.withColumnRenamed("peak_count", "tx_count_5s"), rules
    )


def compare_rules(
    payments: DataFrame,
    time: str,
    rates: DollarRates,
    old_rules: RiskRules = THREE_FLAG_RULES,
    new_rules: RiskRules = FIVE_FLAG_RULES,
) -> DataFrame:
    """Count payments that have a user and timestamp by their three-flag and five-flag scores."""
    projected_df = payments.select(
        "user_id", time, "amount", "currency", "country", "merchant"
    )
    flagged_df = with_five_flags(
        velocity.filter_with_user_and_time(projected_df, time), time, rates, new_rules
    )
    static_flags = old_rules.is_high_value(col("amount")) + old_rules.is_foreign()
    extra_group_cols = [
        static_flags.alias("_static_flags"),
        col("flag_score").alias("new_score"),
    ]
    old_score = col("_static_flags") + old_rules.velocity.exceeded_by(
        array_max("window_counts")
    )
    return (
        velocity.count_by_user_second(
            flagged_df, time, old_rules.velocity.seconds, extra_group_cols
        )
        .groupBy(old_score.alias("old_score"), "new_score")
        .agg(F.sum("tx_count").alias("row_count"))
        .select(
            "old_score",
            "new_score",
            old_rules.is_fraud(col("old_score")).alias("old_fraud"),
            new_rules.is_fraud(col("new_score")).alias("new_fraud"),
            "row_count",
        )
    )


def count_flags_by_batch_scope(
    payments: DataFrame,
    time: str,
    durations: Mapping[str, int] = BATCH_DURATIONS,
    rules: RiskRules = FIVE_FLAG_RULES,
) -> DataFrame:
    """Count the payments the merchant and amount rules would flag for each batch duration.

    Payments without a user or timestamp are excluded. An extra row, 'all', treats the input as a
    single batch. Each duration must be an integer multiple of the next.
    """
    batch_starts = {
        f"_{name}": clock.window_start_seconds(col(time), seconds)
        for name, seconds in durations.items()
    }
    scopes = ["all", *durations]
    subgroup_aggs = {}
    for depth, scope in enumerate(scopes):
        batch_keys = tuple(batch_starts)[:depth]
        subgroup_aggs[batch_keys] = baselines.amount_aggregates(prefix=f"{scope}_")
        subgroup_aggs[("merchant", *batch_keys)] = {f"{scope}_visits": count("*")}
    valid_df = velocity.filter_with_user_and_time(payments, time).select(
        "user_id", "merchant", "amount", *alias_columns(batch_starts)
    )
    stats_df = with_group_aggregates(
        valid_df, ["user_id"], subgroup_aggs.pop(()), subgroup_aggs
    )

    scope_counts = []
    for scope in scopes:
        stats_df = baselines.correct_constant_baseline(stats_df, f"{scope}_")
        counts = {
            "batch_scope": lit(scope),
            "row_count": count("*"),
            "new_merchant_rows": count_if(col(f"{scope}_visits") == 1),
            "anomaly_rows": count_if(col("amount") > rules.anomaly_limit(f"{scope}_")),
            "no_deviation_rows": count_if(isnull(f"{scope}_std_amount_user")),
        }
        scope_counts.append(struct(*alias_columns(counts)))
    return stats_df.agg(array(*scope_counts).alias("_tallies")).select(
        inline("_tallies")
    )
