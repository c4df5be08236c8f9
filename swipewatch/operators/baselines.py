"""Per-user baselines: amount statistics and payment counts by merchant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from swipewatch.functions.arithmetic import all_not_null, alias_columns
from swipewatch.functions.rules import FIVE_FLAG_RULES, RiskRules
from swipewatch.operators.skew import with_group_aggregates


def amount_aggregates(
    amount_col: str = "amount", prefix: str = ""
) -> dict[str, Column]:
    """Return baseline aggregates by name. Apply :func:`correct_constant_baseline` afterwards."""
    return {
        f"{prefix}avg_amount_user": avg(amount_col),
        f"{prefix}std_amount_user": stddev_samp(amount_col),
        f"{prefix}lowest_amount": F.min(amount_col),
        f"{prefix}highest_amount": F.max(amount_col),
    }


def correct_constant_baseline(stats_df: DataFrame, prefix: str = "") -> DataFrame:
    """Set the exact mean and standard deviation where all amounts are equal.

    Floating-point rounding could otherwise make a constant amount exceed its own mean.
    """
    mean_col = f"{prefix}avg_amount_user"
    stddev_col = f"{prefix}std_amount_user"
    min_amount = col(f"{prefix}lowest_amount")
    is_constant = (min_amount == col(f"{prefix}highest_amount")) & col(
        stddev_col
    ).isNotNull()
    return stats_df.withColumns(
        {
            mean_col: when(is_constant, min_amount).otherwise(col(mean_col)),
            stddev_col: when(is_constant, 0.0).otherwise(col(stddev_col)),
        }
    )


def build_amount_profiles(
    payments: DataFrame, extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate amounts per user: counts, mean, sample stddev, min, max and ``extra``."""
    counts = {"tx_count": F.count("*"), "amount_count": F.count("amount")}
    grouped = payments.filter(col("user_id").isNotNull()).groupBy("user_id")
    return correct_constant_baseline(
        grouped.agg(*alias_columns(counts | amount_aggregates()), *extra)
    )


def merge_profiles(parts: DataFrame) -> DataFrame:
    """Merge a few partial profiles per user, built from disjoint payments, into one.

    ``parts`` needs the columns of :func:`build_amount_profiles` plus ``last_paid_at``. Variance is
    computed from squared deviations within and between profiles, which avoids the catastrophic
    cancellation of a naive sum of squares.
    """
    count, mean, stddev = map(
        col, ["amount_count", "avg_amount_user", "std_amount_user"]
    )
    user_window = Window.partitionBy("user_id")
    pooled_mean = try_divide(
        F.sum(count * mean).over(user_window), F.sum(count).over(user_window)
    )
    within_sum_squares = coalesce(stddev**2 * (count - 1), lit(0.0))
    total_sum_squares = F.sum(within_sum_squares + count * (mean - col("_mean")) ** 2)
    merged = (
        parts.withColumn("_mean", pooled_mean)
        .groupBy("user_id")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            F.sum(count).alias("amount_count"),
            F.max("_mean").alias("avg_amount_user"),
            sqrt(try_divide(total_sum_squares, F.sum(count) - 1)).alias(
                "std_amount_user"
            ),
            F.min("lowest_amount").alias("lowest_amount"),
            F.max("highest_amount").alias("highest_amount"),
            F.max("last_paid_at").alias("last_paid_at"),
        )
    )
    return correct_constant_baseline(merged)


def merchant_counts(payments: DataFrame) -> DataFrame:
    """Count payments per user and merchant as ``merchant_count_user``."""
    group_keys = ["user_id", "merchant"]
    grouped = payments.filter(all_not_null(group_keys)).groupBy(*group_keys)
    return grouped.agg(F.count("*").alias("merchant_count_user"))


def find_amount_anomalies(
    payments: DataFrame, amount_col: str = "amount", rules: RiskRules = FIVE_FLAG_RULES
) -> DataFrame:
    """Return payments above their user's anomaly limit, with the baseline and ``z_score``."""
    valid_df = payments.filter(all_not_null(["user_id", amount_col]))
    baseline_df = correct_constant_baseline(
        with_group_aggregates(valid_df, ["user_id"], amount_aggregates(amount_col))
    )
    z_score = try_divide(col(amount_col) - col("avg_amount_user"), "std_amount_user")
    return baseline_df.filter(rules.is_anomaly(col(amount_col)) == 1).withColumn(
        "z_score", z_score
    )
