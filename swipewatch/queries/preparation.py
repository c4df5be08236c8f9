"""Feature preparation queries that build training data from stored and landed payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from swipewatch.functions import clock
from swipewatch.functions.rules import LONG_VELOCITY_LIMIT
from swipewatch.operators import features, quality, quantiles, splits, velocity
from swipewatch.operators.scaling import FeatureScaler, scaled_name
from swipewatch.plans import preparation
from swipewatch.plans.preparation import IMPUTED_FEATURES
from swipewatch.queries.common import (
    BURST_FEATURES_SQL,
    RISK_FEATURES_SQL,
    ZERO_FILLED_SQL,
    scaled_sql,
)
from swipewatch.sources.storage import create_unique_folder
from swipewatch.sources.tables import read_table, table_path


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's hour and weekday in UTC and local time, plus a purchase indicator."""
    local_time = clock.utc_to_local(col("timestamp_ts"))
    return features.with_calendar_features(_read_payments(spark, data_dir)).select(
        "transaction_id",
        "timestamp_ts",
        "hour_of_day",
        "day_of_week",
        local_time.alias("local_time"),
        clock.hour_or_zero(local_time).alias("local_hour"),
        clock.weekday_or_zero(local_time).alias("local_day_of_week"),
        "type_index",
    )


CALENDAR_FEATURES_SQL = """
    SELECT transaction_id, timestamp_ts, coalesce(hour(timestamp_ts), 0)::INT AS hour_of_day,
           coalesce(dayofweek(timestamp_ts) + 1, 0)::INT AS day_of_week,
           timestamp_ts + INTERVAL 8 HOUR AS local_time,
           coalesce(hour(local_time), 0)::INT AS local_hour,
           coalesce(dayofweek(local_time) + 1, 0)::INT AS local_day_of_week,
           coalesce(type = 'purchase', false)::INT AS type_index
    FROM card_transactions"""


def prepare_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logistic model's dataset and return it without the vector and imputed columns.

    Incomplete payments are dropped. Each of the six features is divided by its sample standard
    deviation.
    """
    output_dir = create_unique_folder(spark, "burst-features")
    features_df = preparation.prepare_burst_features(
        _read_payments(spark, data_dir), output_dir
    )
    imputed_cols = [f"{name}_imputed" for name in IMPUTED_FEATURES]
    return features_df.drop("features_vector", "scaled_features", *imputed_cols)


SCALED_FEATURES_SQL = f"""
    WITH featured AS ({BURST_FEATURES_SQL}) SELECT *, {scaled_sql("featured")} FROM featured"""


def prepare_model_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tree model's dataset, with the nine features and label for every landed row.

    Null features are filled with 0. Unlabelled rows are retained here and skipped during training.
    """
    landed_path = table_path(data_dir, "landed_features")
    return preparation.prepare_risk_features(
        spark, landed_path, create_unique_folder(spark, "risk-features")
    )


MODEL_READY_SQL = f"SELECT {ZERO_FILLED_SQL}, is_fraudulent FROM ({RISK_FEATURES_SQL})"


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments with null amounts and window counts imputed using the exact median.

    Uses the lower median for an even number of values, and 0 for an all-null column.
    """
    payments_df = velocity.with_fixed_window_count(
        _read_payments(spark, data_dir),
        "timestamp_ts",
        LONG_VELOCITY_LIMIT.seconds,
        "user_tx_count",
    ).select("transaction_id", *IMPUTED_FEATURES)
    medians = quantiles.compute_exact_medians(payments_df, IMPUTED_FEATURES)
    return quantiles.with_imputed(payments_df, IMPUTED_FEATURES, medians)


MEDIAN_IMPUTED_SQL = """
    SELECT *, coalesce(amount, quantile_disc(amount, 0.5) OVER (), 0) AS amount_imputed,
           coalesce(user_tx_count, quantile_disc(user_tx_count, 0.5) OVER (), 0)
               AS user_tx_count_imputed
    FROM (SELECT transaction_id, amount,
                 CASE WHEN user_id IS NOT NULL AND timestamp_ts IS NOT NULL THEN count(*) OVER (
                     PARTITION BY user_id, time_bucket(INTERVAL 5 MINUTE, timestamp_ts))
                 END AS user_tx_count
          FROM card_transactions)"""


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians of the landed numeric features in a single pass.

    Each estimate is an observed value from the column, with a rank error of at most 0.02%.
    """
    landed_df = read_table(spark, data_dir, "landed_features")
    return quantiles.estimate_medians(
        landed_df, ["amount", "avg_amount_user", "std_amount_user"]
    )


def apply_saved_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the latest week's features with a saved scaler fitted only on earlier payments."""
    payments_df = _read_payments(spark, data_dir)
    payment_date = col("timestamp_ts").cast("date")
    cutoff_date = splits.get_lookback_start_date(
        quality.filter_complete_payments(payments_df), payment_date
    )
    is_recent = payment_date >= lit(cutoff_date).cast("date")
    # No window spans midnight, so features can be computed independently for each period.
    history_df = features.burst_features(payments_df.filter(~is_recent))
    scaler_path = f"{create_unique_folder(spark, 'scaling')}/scaling.json"
    FeatureScaler.fit(history_df, features.BURST_FEATURES).save(spark, scaler_path)

    scaled_df = FeatureScaler.load(spark, scaler_path).apply(
        features.burst_features(payments_df.filter(is_recent))
    )
    scaled_cols = map(scaled_name, features.BURST_FEATURES)
    return scaled_df.select("transaction_id", "timestamp_ts", *scaled_cols)


RECENT_SCALED_FEATURES_SQL = f"""
    WITH featured AS (
        SELECT *, timestamp_ts::DATE >= max(timestamp_ts::DATE) OVER () - 6 AS is_new
        FROM ({BURST_FEATURES_SQL})),
    past AS (SELECT * FROM featured WHERE NOT is_new)
    SELECT transaction_id, timestamp_ts, {scaled_sql("past")} FROM featured WHERE is_new"""


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete payments to a reproducible, random 80/20 train/test split."""
    complete_df = quality.filter_complete_payments(_read_payments(spark, data_dir))
    return splits.with_random_split(complete_df.select(*quality.REQUIRED_FIELDS))


def stratified_split_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled rows into a 20% holdout set and three even folds, stratified by label."""
    landed_df = read_table(spark, data_dir, "landed_features")
    labels_df = landed_df.select("transaction_id", "event_time", "is_fraudulent")
    return splits.with_stratified_split(labels_df)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's row count and the class weight that balances fraud and non-fraud."""
    return splits.compute_class_weights(read_table(spark, data_dir, "landed_features"))


CLASS_WEIGHTS_SQL = """
    SELECT is_fraudulent, count(*) AS row_count,
           count(*) / (SELECT count(is_fraudulent) FROM landed_features) AS row_share,
           if(is_fraudulent = 0, 1,
              (SELECT count(*) FROM landed_features WHERE is_fraudulent = 0) / count(*))
               AS class_weight
    FROM landed_features WHERE is_fraudulent IS NOT NULL GROUP BY is_fraudulent"""
