"""Data quality checks on stored and landed payments, and summaries for review."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipewatch.operators import features, quality, review
from swipewatch.plans import preparation
from swipewatch.queries.common import read_fx_rates
from swipewatch.sources.tables import read_table, table_path

_SCORING_CANDIDATES = ("landed_features", "card_transactions", "stored_predictions")

_LABEL_COUNTS_SQL = """
    count(*) AS row_count, count(is_fraudulent) AS labelled_rows,
    count(*) FILTER (is_fraudulent = 1) AS fraud_rows,
    fraud_rows / nullif(labelled_rows, 0) AS fraud_rate"""

_FILLED_FLAGS_SQL = """
    SELECT *, is_high_value + is_foreign_tx + is_rapid_tx + is_new_merchant + is_amount_anomaly
           AS flags_set
    FROM (SELECT user_id, event_date, is_fraudulent,
                 coalesce(COLUMNS('^is_(high|foreign|rapid|new|amount)_.*'), 0)
          FROM landed_features)"""


def _read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_features")


def _read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table with the schema inferred from its files instead of the declared schema."""
    return spark.read.parquet(table_path(data_dir, table))


def check_landed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed dataset's row count and null counts per column.

    Also logs the schema and a preview so the data can be inspected before training.
    """
    landed = _read_with_inferred_schema(spark, data_dir, "landed_features")
    return preparation.inspect_dataset(landed, "landed_features")


NULL_COUNTS_SQL = """
    SELECT column_name, row_count, row_count - present AS null_count, null_count > 0 AS has_nulls
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM landed_features)
          ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE present)"""


def null_profile_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in the landed dataset by date partition and column."""
    counts = quality.count_nulls(
        _read_with_inferred_schema(spark, data_dir, "landed_features"), ["event_date"]
    )
    null_count = col("null_count")
    return counts.filter(null_count > 0).withColumn(
        "null_share", null_count / col("row_count")
    )


NULLS_BY_DATE_SQL = """
    SELECT event_date, column_name, row_count, row_count - present AS null_count,
           null_count / row_count AS null_share
    FROM (UNPIVOT (SELECT event_date, count(*) AS row_count, count(COLUMNS(* EXCLUDE (event_date)))
                   FROM landed_features GROUP BY event_date)
          ON COLUMNS(* EXCLUDE (event_date, row_count)) INTO NAME column_name VALUE present)
    WHERE null_count > 0"""


def incomplete_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by missing-field pattern to show how many are dropped during cleaning."""
    return quality.count_missing_field_patterns(
        read_table(spark, data_dir, "card_transactions")
    )


MISSING_FIELD_PATTERNS_SQL = """
    SELECT *, row_count / sum(row_count) OVER () AS row_share,
           NOT (no_transaction_id OR no_user_id OR no_amount OR no_timestamp) AS kept
    FROM (SELECT transaction_id IS NULL AS no_transaction_id, user_id IS NULL AS no_user_id,
                 amount IS NULL AS no_amount, timestamp_ts IS NULL AS no_timestamp,
                 count(*) AS row_count
          FROM card_transactions GROUP BY ALL)"""


def validate_scoring_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored datasets can be scored and which are empty or missing columns."""
    results = [
        features.check_scoring_readiness(
            _read_with_inferred_schema(spark, data_dir, table), table
        )
        for table in _SCORING_CANDIDATES
    ]
    return reduce(DataFrame.unionByName, results)


SCORING_READINESS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, *, missing_columns = '' AND has_rows AS accepted
    FROM (WITH stored AS (SELECT column_name FROM (DESCRIBE {table}))
          SELECT coalesce(string_agg(name, ',' ORDER BY place), '') AS missing_columns,
                 EXISTS (FROM {table}) AS has_rows
          FROM unnest({list(features.SCORING_COLUMNS)}) WITH ORDINALITY AS required(name, place)
          WHERE name NOT IN (FROM stored)
            AND NOT (name IN ('hour_of_day', 'day_of_week') AND 'event_time' IN (FROM stored)))"""
    for table in _SCORING_CANDIDATES
)


def repeated_landings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate landed payments and flag conflicting values.

    Exact duplicates suggest a replay; conflicting amounts or labels need manual review.
    """
    return quality.find_duplicate_payments(_read_landed(spark, data_dir))


DUPLICATE_PAYMENTS_SQL = """
    SELECT transaction_id, count(*) AS copies, count(DISTINCT landed) AS variants,
           count(DISTINCT amount) > 1 AS amount_conflict,
           count(DISTINCT is_fraudulent) > 1 AS label_conflict
    FROM landed_features landed WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id HAVING count(*) > 1"""


def flag_combination_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label leakage from the five flags, which inflates model metrics."""
    return review.summarize_fraud_by_flags(_read_landed(spark, data_dir))


FRAUD_BY_FLAGS_SQL = f"""
    SELECT * EXCLUDE (user_id, event_date, is_fraudulent), {_LABEL_COUNTS_SQL},
           count(*) FILTER (is_fraudulent <> (flags_set >= 4)::INT) AS rule_mismatches
    FROM ({_FILLED_FLAGS_SQL}) GROUP BY 1, 2, 3, 4, 5, 6"""


def daily_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, labelled fraud and USD exposure per day and country."""
    return review.summarize_daily_exposure(
        _read_landed(spark, data_dir), read_fx_rates(spark, data_dir)
    )


EXPOSURE_BY_DAY_SQL = f"""
    SELECT event_date, country, {_LABEL_COUNTS_SQL},
           coalesce(sum(amount * coalesce(rate, 1)), 0) AS total_usd,
           coalesce(sum(amount * coalesce(rate, 1)) FILTER (is_fraudulent = 1), 0) AS fraud_usd
    FROM landed_features LEFT JOIN fx_rates USING (currency) GROUP BY event_date, country"""


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 20 riskiest users for manual review.

    Users are ranked by number of payments labelled as fraud, then highest flag score, then ID.
    """
    return review.get_riskiest_users(_read_landed(spark, data_dir))


RISKIEST_USERS_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY event_date
                                 ORDER BY fraud_rows DESC, peak_score DESC, user_id)::INT
           AS queue_position
    FROM (SELECT event_date, user_id, count(*) AS tx_count,
                 count(*) FILTER (is_fraudulent = 1) AS fraud_rows, max(flags_set) AS peak_score
          FROM ({_FILLED_FLAGS_SQL})
          WHERE event_date IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
    QUALIFY queue_position <= 20"""
