"""Queries for individual risk rules, per-user baselines and the impact of rule changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipewatch.functions.arithmetic import indicator
from swipewatch.functions.rules import FIVE_FLAG_RULES, THREE_FLAG_RULES
from swipewatch.operators import baselines, quantiles, risk
from swipewatch.queries.common import (
    DECODED_PAYMENTS_SQL,
    IS_FOREIGN_SQL,
    PAYMENTS_WITH_USER_AND_TIME_SQL,
    backlog,
    create_daily_feed,
    five_flags_sql,
    sliding_pairs_sql,
    read_fx_rates,
)
from swipewatch.sources.storage import create_unique_folder
from swipewatch.sources.tables import read_table
from swipewatch.streaming import landing, profiles

_PROFILE_COLUMNS = (
    "user_id",
    "tx_count",
    "amount_count",
    "avg_amount_user",
    "std_amount_user",
)

_PROFILE_SQL = """
    user_id, count(*) AS tx_count, count(amount) AS amount_count,
    avg(amount) AS avg_amount_user, stddev_samp(amount) AS std_amount_user"""


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def _read_payments_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fx_rates(spark, data_dir).convert(_read_payments(spark, data_dir))


def usd_static_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment to USD and add the stateless flags from both rule sets.

    Amounts with no exchange rate are treated as USD, with ``rate_known`` set to false.
    """
    return _read_payments_in_usd(spark, data_dir).select(
        "transaction_id",
        "amount",
        "currency",
        "country",
        "rate_known",
        "amount_usd",
        FIVE_FLAG_RULES.is_high_value(col("amount_usd")).alias("is_high_value"),
        THREE_FLAG_RULES.is_high_value(col("amount")).alias("is_high_raw"),
        FIVE_FLAG_RULES.is_foreign().alias("is_foreign_tx"),
    )


STATIC_FLAGS_SQL = f"""
    SELECT transaction_id, amount, currency, country, rate IS NOT NULL AS rate_known,
           amount * coalesce(rate, 1) AS amount_usd,
           coalesce(amount_usd > 7000, false)::INT AS is_high_value,
           coalesce(amount > 400, false)::INT AS is_high_raw, {IS_FOREIGN_SQL} AS is_foreign_tx
    FROM card_transactions LEFT JOIN fx_rates USING (currency)"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upper quantiles of USD amounts per currency to calibrate the high-value threshold.

    Each estimate is an observed value for that currency, with a rank error of at most 0.02%.
    """
    return quantiles.estimate_usd_quantiles(_read_payments_in_usd(spark, data_dir))


def user_amount_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation and anomaly threshold of each user's payment amounts."""
    threshold = FIVE_FLAG_RULES.anomaly_limit().alias("anomaly_limit")
    return baselines.build_amount_profiles(_read_payments(spark, data_dir)).select(
        *_PROFILE_COLUMNS, threshold
    )


AMOUNT_PROFILES_SQL = f"""
    SELECT {_PROFILE_SQL}, avg(amount) + 3 * stddev_samp(amount) AS anomaly_limit
    FROM card_transactions WHERE user_id IS NOT NULL GROUP BY user_id"""


def user_merchant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per user and merchant, flagging merchants the user paid only once."""
    counts_df = baselines.merchant_counts(_read_payments(spark, data_dir))
    return counts_df.withColumn(
        "is_new_merchant", indicator(col("merchant_count_user") == 1)
    )


MERCHANT_COUNTS_SQL = """
    SELECT user_id, merchant, count(*) AS merchant_count_user,
           (count(*) = 1)::INT AS is_new_merchant
    FROM card_transactions WHERE user_id IS NOT NULL AND merchant IS NOT NULL GROUP BY ALL"""


def usd_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments above the user's anomaly threshold, with all amounts converted to USD."""
    return baselines.find_amount_anomalies(
        _read_payments_in_usd(spark, data_dir), "amount_usd"
    ).select(
        "transaction_id",
        "user_id",
        "amount_usd",
        col("avg_amount_user").alias("avg_usd"),
        col("std_amount_user").alias("std_usd"),
        "z_score",
    )


USD_ANOMALIES_SQL = """
    SELECT *, (amount_usd - avg_usd) / std_usd AS z_score
    FROM (SELECT *, avg(amount_usd) OVER (PARTITION BY user_id) AS avg_usd,
                 stddev_samp(amount_usd) OVER (PARTITION BY user_id) AS std_usd
          FROM (SELECT transaction_id, user_id, amount * coalesce(rate, 1) AS amount_usd
                FROM card_transactions LEFT JOIN fx_rates USING (currency)
                WHERE user_id IS NOT NULL))
    WHERE std_usd > 0 AND amount_usd > avg_usd + 3 * std_usd"""


def compare_rule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the three-flag and five-flag risk scores over the same payments."""
    rates = read_fx_rates(spark, data_dir)
    return risk.compare_rules(_read_payments(spark, data_dir), "timestamp_ts", rates)


RULE_COMPARISON_SQL = f"""
    WITH flagged AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no
        FROM ({five_flags_sql(PAYMENTS_WITH_USER_AND_TIME_SQL, "timestamp_ts")})),
    peaks AS (
        SELECT row_no, max(tx_count) AS peak
        FROM ({sliding_pairs_sql("SELECT * FROM flagged")}) GROUP BY row_no)
    SELECT *, old_score >= 2 AS old_fraud, new_score >= 4 AS new_fraud
    FROM (SELECT coalesce(amount > 400, false)::INT + is_foreign_tx + (peak > 2)::INT AS old_score,
                 flag_score AS new_score, count(*) AS row_count
          FROM flagged JOIN peaks USING (row_no) GROUP BY ALL)"""


def batch_scope_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merchant and amount flags by batch duration to help choose a trigger interval."""
    return risk.count_flags_by_batch_scope(
        _read_payments(spark, data_dir), "timestamp_ts"
    )


FLAGS_BY_BATCH_SCOPE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{scope}' AS batch_scope, count(*) AS row_count,
           count(*) FILTER (merchant IS NOT NULL AND visits = 1) AS new_merchant_rows,
           count(*) FILTER (deviation > 0 AND amount > mean + 3 * deviation) AS anomaly_rows,
           count(*) FILTER (deviation IS NULL) AS no_deviation_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY {partition_keys}, merchant) AS visits,
                 avg(amount) OVER (PARTITION BY {partition_keys}) AS mean,
                 stddev_samp(amount) OVER (PARTITION BY {partition_keys}) AS deviation
          FROM ({PAYMENTS_WITH_USER_AND_TIME_SQL}))"""
    for scope, partition_keys in {
        "minute": "user_id, date_trunc('minute', timestamp_ts)",
        "hour": "user_id, date_trunc('hour', timestamp_ts)",
        "day": "user_id, date_trunc('day', timestamp_ts)",
        "all": "user_id",
    }.items()
)


def stream_history_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages and flag new merchants and amount anomalies against each user's history.

    The payment history is static, so the flags do not depend on micro-batch boundaries.
    """
    work_dir = create_unique_folder(spark, "history-flags")
    feed = backlog(spark, data_dir, "tx_messages")
    return landing.land_with_history_flags(
        feed,
        _read_payments(spark, data_dir),
        f"{work_dir}/flagged",
        f"{work_dir}/checkpoint",
    )


HISTORY_FLAGS_SQL = f"""
    SELECT message_id, user_id, merchant, amount, avg_amount_user, std_amount_user,
           CASE WHEN user_id IS NOT NULL AND merchant IS NOT NULL
                THEN coalesce(merchant_count_user, 0) END AS history_visits,
           coalesce(history_visits = 0, false)::INT AS is_new_merchant,
           coalesce(amount > avg_amount_user + 3 * std_amount_user
                    AND NOT (amount = lowest AND amount = highest), false)::INT AS is_amount_anomaly
    FROM ({DECODED_PAYMENTS_SQL})
    LEFT JOIN (SELECT {_PROFILE_SQL}, min(amount) AS lowest, max(amount) AS highest
               FROM card_transactions GROUP BY user_id) USING (user_id)
    LEFT JOIN ({MERCHANT_COUNTS_SQL}) USING (user_id, merchant)"""


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages in daily micro-batches to maintain a table of per-user spending baselines."""
    work_dir = create_unique_folder(spark, "profiles")
    feed = create_daily_feed(spark, data_dir, "tx_messages", work_dir)
    profiles_df = profiles.maintain_profiles(
        feed, f"{work_dir}/profiles", f"{work_dir}/checkpoint"
    )
    return profiles_df.select(*_PROFILE_COLUMNS, "last_paid_at")


STREAMED_PROFILES_SQL = f"""
    SELECT {_PROFILE_SQL}, max(timestamp_utc) AS last_paid_at
    FROM ({DECODED_PAYMENTS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id"""
