"""Prediction monitoring: fraud ratios, changes between runs and comparison with labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    lag,
    lit,
    struct,
    when,
)

from swipewatch.functions.arithmetic import ratio_or_zero
from swipewatch.operators.evaluation import (
    SERVING_THRESHOLD,
    confusion_counts,
    confusion_metrics,
)

# Alert when the predicted fraud ratio exceeds this value.
ALERT_RATIO = 0.05

# A payment's current prediction is the maximum when ordered by these columns.
RECENCY_ORDER = (
    "run_date",
    "inference_timestamp",
    "fraud_probability",
    "predicted_fraud",
)


def apply_threshold(
    probability: Column, threshold: Column | float = SERVING_THRESHOLD
) -> Column:
    """Return 1 for a probability at or above the threshold and 0 for one below it."""
    return (probability >= threshold).cast("int")


def fraud_ratio(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row count, fraud count, fraud ratio (0 if empty) and mean probability per group."""
    row_count = count("*")
    fraud_count = count_if(col("predicted_fraud") == 1)
    return predictions.groupBy(*by).agg(
        row_count.alias("row_count"),
        fraud_count.alias("fraud_count"),
        ratio_or_zero(fraud_count, row_count).alias("fraud_ratio"),
        avg("fraud_probability").alias("mean_probability"),
    )


def daily_alerts(predictions: DataFrame, threshold: float = ALERT_RATIO) -> DataFrame:
    """Compute each run date's fraud ratio and alert, marked new if the previous run had none."""
    # An unpartitioned window is safe because there is only one row per run date.
    previous_ratio = lag("fraud_ratio").over(Window.orderBy("run_date"))
    alert = col("fraud_ratio") > threshold
    return fraud_ratio(predictions, ["run_date"]).select(
        "run_date",
        "row_count",
        "fraud_ratio",
        "mean_probability",
        alert.alias("alert"),
        previous_ratio.alias("previous_ratio"),
        (alert & ~coalesce(previous_ratio > threshold, lit(False))).alias("new_alert"),
    )


def cumulative_alerts(daily_df: DataFrame, threshold: float = ALERT_RATIO) -> DataFrame:
    """Compute cumulative fraud ratios and alerts from :func:`fraud_ratio` grouped by run date."""
    # An unpartitioned window is safe because there is only one row per run date.
    cumulative_window = Window.orderBy("run_date")
    total_rows = F.sum("row_count").over(cumulative_window)
    total_frauds = F.sum("fraud_count").over(cumulative_window)
    return daily_df.select(
        "run_date",
        total_rows.alias("total_rows"),
        total_frauds.alias("total_frauds"),
        (total_frauds / total_rows).alias("fraud_ratio"),
        (total_frauds / total_rows > threshold).alias("alert"),
    )


def current_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction for each payment, with ``run_dates`` and ``ever_flagged``."""
    return (
        _drop_null_transaction_ids(predictions)
        .groupBy("transaction_id")
        .agg(
            F.max(struct(*RECENCY_ORDER)).alias("_current"),
            collect_set("run_date").alias("run_dates"),
            (F.max("predicted_fraud") == 1).alias("ever_flagged"),
        )
        .select("transaction_id", "_current.*", "run_dates", "ever_flagged")
    )


def merge_current(parts: DataFrame) -> DataFrame:
    """Merge a few results of :func:`current_predictions`. Idempotent and order-independent."""
    return (
        parts.groupBy("transaction_id")
        .agg(
            F.max(struct(*RECENCY_ORDER)).alias("_current"),
            array_distinct(flatten(collect_list("run_dates"))).alias("run_dates"),
            F.max("ever_flagged").alias("ever_flagged"),
        )
        .select("transaction_id", "_current.*", "run_dates", "ever_flagged")
    )


def find_prediction_changes(predictions: DataFrame) -> DataFrame:
    """Return the dates on which a payment's prediction changed since its previous scoring date."""
    daily_df = (
        _drop_null_transaction_ids(predictions)
        .groupBy("transaction_id", "run_date")
        .agg(F.max("predicted_fraud").alias("predicted_fraud"))
    )
    transaction_window = Window.partitionBy("transaction_id").orderBy("run_date")
    return (
        daily_df.withColumns(
            {
                "previous_date": lag("run_date").over(transaction_window),
                "_previous": lag("predicted_fraud").over(transaction_window),
            }
        )
        .filter(col("predicted_fraud") != col("_previous"))
        .select("transaction_id", "run_date", "previous_date", "predicted_fraud")
    )


def daily_confusion_counts(predictions: DataFrame, landed: DataFrame) -> DataFrame:
    """Compute confusion counts per run date against each payment's maximum landed label."""
    max_label = F.max("is_fraudulent").alias("label")
    labels = _drop_null_transaction_ids(landed).groupBy("transaction_id").agg(max_label)
    # Pre-aggregate to avoid join skew: a hot or null key has at most two rows per date.
    prediction_counts = predictions.groupBy(
        "transaction_id", "run_date", "predicted_fraud"
    ).count()
    label = col("label")
    row_count = col("count")
    metrics = confusion_metrics()
    return (
        prediction_counts.join(labels, "transaction_id", "left")
        .groupBy("run_date")
        .agg(
            F.sum(when(label.isNull(), row_count).otherwise(0)).alias("unlabelled"),
            *confusion_counts(label, col("predicted_fraud") == 1, row_count),
        )
        .withColumns(
            {name: metrics[name] for name in ("precision_score", "recall_score")}
        )
    )


def find_unscored_payments(landed: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row per landed payment that has no prediction."""
    payments = (
        _drop_null_transaction_ids(landed)
        .groupBy("transaction_id")
        .agg(
            count("*").alias("landed_rows"),
            F.min("event_date").alias("first_event_date"),
            (count_if(col("is_fraudulent") == 1) > 0).alias("labelled_fraud"),
        )
    )
    scored_ids = (
        _drop_null_transaction_ids(predictions).select("transaction_id").distinct()
    )
    return payments.join(scored_ids, "transaction_id", "left_anti")


def _drop_null_transaction_ids(df: DataFrame) -> DataFrame:
    return df.filter(col("transaction_id").isNotNull())
