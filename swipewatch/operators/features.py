"""Feature engineering shared by training and scoring to prevent training-serving skew.

Both models have target leakage: ``rapid_transaction`` is itself a burst feature, and
``is_fraudulent`` is mostly determined by the five flags. Metrics near 1 reflect this leakage, not
model quality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, dayofweek, hour, lit

from swipewatch.functions import clock
from swipewatch.functions.arithmetic import indicator
from swipewatch.functions.rules import FIVE_FLAGS, LONG_VELOCITY_LIMIT, VelocityLimit
from swipewatch.operators import quality, velocity

RISK_FEATURES = (
    *FIVE_FLAGS,
    "hour_of_day",
    "day_of_week",
    "avg_amount_user",
    "std_amount_user",
)
RISK_LABEL = "is_fraudulent"
SCORING_COLUMNS = ("transaction_id", *RISK_FEATURES)

BURST_FEATURES = (
    "amount",
    "user_tx_count",
    "hour_of_day",
    "day_of_week",
    "type_index",
    "rapid_transaction",
)
BURST_LABEL = "rapid_transaction"


def with_calendar_features(
    payments: DataFrame, time_col: str = "timestamp_ts"
) -> DataFrame:
    """Add ``hour_of_day`` and ``day_of_week`` (0 for null timestamps) and a purchase indicator."""
    return payments.withColumns(
        {
            "hour_of_day": clock.hour_or_zero(time_col),
            "day_of_week": clock.weekday_or_zero(time_col),
            "type_index": indicator(col("type") == "purchase"),
        }
    )


def burst_features(
    payments: DataFrame, limit: VelocityLimit = LONG_VELOCITY_LIMIT
) -> DataFrame:
    """Drop incomplete payments, then add :data:`BURST_FEATURES` and the window start."""
    calendar_df = with_calendar_features(quality.filter_complete_payments(payments))
    velocity_df = velocity.with_fixed_window_count(
        calendar_df, "timestamp_ts", limit.seconds, "user_tx_count"
    ).fillna(0, subset=["user_tx_count"])
    return velocity_df.withColumn(BURST_LABEL, limit.exceeded_by(col("user_tx_count")))


def with_event_time_features(landed: DataFrame) -> DataFrame:
    """Add the hour and weekday of ``event_time``, if present, without time zone conversion."""
    if "event_time" not in landed.columns:
        return landed
    return landed.withColumns(
        {"hour_of_day": hour("event_time"), "day_of_week": dayofweek("event_time")}
    )


def risk_features(landed: DataFrame) -> DataFrame:
    """Add time features, require all :data:`RISK_FEATURES` and fill their nulls with 0."""
    features_df = with_event_time_features(landed)
    quality.require_columns(features_df, RISK_FEATURES)
    return features_df.fillna(0, subset=list(RISK_FEATURES))


def scoring_features(landed: DataFrame) -> DataFrame:
    """Add time features, preserving nulls. Raise an error listing missing :data:`SCORING_COLUMNS`."""
    features_df = with_event_time_features(landed)
    quality.require_columns(features_df, SCORING_COLUMNS)
    return features_df


def check_scoring_readiness(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row reporting whether the dataset has all scoring columns and is non-empty."""
    missing = quality.missing_columns(with_event_time_features(df), SCORING_COLUMNS)
    has_rows = count("*") > 0
    return df.limit(1).agg(
        lit(table_name).alias("table_name"),
        lit(",".join(missing)).alias("missing_columns"),
        has_rows.alias("has_rows"),
        (has_rows & lit(not missing)).alias("accepted"),
    )


def require_scorable(df: DataFrame, table_name: str) -> None:
    """Raise ``ValueError`` if the dataset fails the checks in :func:`check_scoring_readiness`."""
    quality.require_rows(scoring_features(df), table_name)


def filter_labelled(df: DataFrame, label_col: str = RISK_LABEL) -> DataFrame:
    """Return rows with a non-null label."""
    return df.filter(col(label_col).isNotNull())
