"""Summaries of landed payments for manual fraud review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from swipewatch.functions.arithmetic import sum_columns, all_not_null
from swipewatch.functions.rules import FIVE_FLAG_RULES, FIVE_FLAGS, RiskRules
from swipewatch.operators.currency import DollarRates


def label_count_aggregates() -> list[Column]:
    """Return the ``row_count``, ``labelled_rows`` and ``fraud_rows`` aggregates."""
    return [
        count("*").alias("row_count"),
        count("is_fraudulent").alias("labelled_rows"),
        count_if(col("is_fraudulent") == 1).alias("fraud_rows"),
    ]


def summarize_fraud_by_flags(
    landed: DataFrame, rules: RiskRules = FIVE_FLAG_RULES
) -> DataFrame:
    """Compute the fraud rate and label/rule mismatch count per combination of the five flags."""
    flag_count = sum_columns(map(col, FIVE_FLAGS))
    expected_label = rules.is_fraud(flag_count).cast("int")
    return (
        landed.fillna(0, subset=list(FIVE_FLAGS))
        .groupBy(*FIVE_FLAGS)
        .agg(
            flag_count.alias("flags_set"),
            *label_count_aggregates(),
            avg("is_fraudulent").alias("fraud_rate"),
            count_if(col("is_fraudulent") != expected_label).alias("rule_mismatches"),
        )
    )


def summarize_daily_exposure(landed: DataFrame, rates: DollarRates) -> DataFrame:
    """Compute counts and USD totals of all and of fraudulent payments per date and country."""
    amount_usd = col("amount_usd")
    fraud_amount_usd = when(col("is_fraudulent") == 1, amount_usd)
    return (
        rates.convert(landed)
        .groupBy("event_date", "country")
        .agg(
            *label_count_aggregates(),
            avg("is_fraudulent").alias("fraud_rate"),
            coalesce(F.sum(amount_usd), lit(0.0)).alias("total_usd"),
            coalesce(F.sum(fraud_amount_usd), lit(0.0)).alias("fraud_usd"),
        )
    )


def get_riskiest_users(landed: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` users per date, ranked by fraud count and then maximum flag score."""
    score = sum_columns(coalesce(flag, lit(0)) for flag in FIVE_FLAGS)
    user_stats = (
        landed.filter(all_not_null(["event_date", "user_id"]))
        .groupBy("event_date", "user_id")
        .agg(
            count("*").alias("tx_count"),
            count_if(col("is_fraudulent") == 1).alias("fraud_rows"),
            F.max(score).alias("peak_score"),
        )
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("fraud_rows"), desc("peak_score"), "user_id"
    )
    # Spark applies the limit in every task before the shuffle, so no task ranks a whole date.
    return (
        user_stats.withColumn("queue_position", row_number().over(rank_window))
        .filter(col("queue_position") <= top_n)
        .select(
            "event_date",
            "queue_position",
            "user_id",
            "tx_count",
            "fraud_rows",
            "peak_score",
        )
    )
