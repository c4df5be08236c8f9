"""Monitoring and maintenance queries for the predictions stored by scoring runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from swipewatch.operators import predictions
from swipewatch.operators.evaluation import NEUTRAL_THRESHOLD
from swipewatch.plans import monitoring, scoring
from swipewatch.queries.common import backlog
from swipewatch.sources import datasets
from swipewatch.sources.storage import create_unique_folder
from swipewatch.sources.tables import read_table
from swipewatch.streaming import alerts


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_predictions")


def _get_latest_run_date(predictions_df: DataFrame) -> date | None:
    return predictions_df.agg(F.max("run_date")).first()[0]


def monitor_fraud_ratio(
    spark: SparkSession, data_dir: str, threshold: float = predictions.ALERT_RATIO
) -> DataFrame:
    """Return the predicted fraud ratio and alert status across all stored predictions.

    A notification is recorded when the ratio is strictly above the threshold.
    """
    return monitoring.monitor(
        _read_predictions(spark, data_dir),
        create_unique_folder(spark, "monitor"),
        threshold,
    )


FRAUD_RATIO_SQL = """
    SELECT count(*) AS row_count, count(*) FILTER (predicted_fraud = 1) AS fraud_count,
           coalesce(fraud_count / nullif(row_count, 0), 0) AS fraud_ratio,
           0.05::DOUBLE AS threshold, fraud_ratio > threshold AS alert
    FROM stored_predictions"""


def run_date_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud ratio per run date to detect spikes that the overall ratio masks."""
    return predictions.daily_alerts(_read_predictions(spark, data_dir))


DAILY_ALERTS_SQL = """
    SELECT *, fraud_ratio > 0.05 AS alert,
           alert AND coalesce(previous_ratio, 0) <= 0.05 AS new_alert
    FROM (SELECT run_date, count(*) AS row_count, avg(predicted_fraud) AS fraud_ratio,
                 avg(fraud_probability) AS mean_probability,
                 lag(avg(predicted_fraud)) OVER (ORDER BY run_date) AS previous_ratio
          FROM stored_predictions GROUP BY run_date)"""


def stream_running_fraud_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream predictions and record the cumulative fraud ratio and alert status per run date."""
    work_dir = create_unique_folder(spark, "ratio")
    feed = backlog(spark, data_dir, "stored_predictions")
    return alerts.track_fraud_ratio(feed, f"{work_dir}/ratio", f"{work_dir}/checkpoint")


CUMULATIVE_ALERTS_SQL = """
    SELECT *, total_frauds / total_rows AS fraud_ratio, fraud_ratio > 0.05 AS alert
    FROM (SELECT DISTINCT run_date, count(*) OVER (ORDER BY run_date) AS total_rows,
                 sum(predicted_fraud) OVER (ORDER BY run_date)::BIGINT AS total_frauds
          FROM stored_predictions)"""


def inference_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and log each scoring run's row count and fraud ratio from its predictions."""
    return monitoring.rebuild_scoring_runs(
        _read_predictions(spark, data_dir), create_unique_folder(spark, "runs")
    )


SCORING_RUNS_SQL = """
    SELECT run_date, inference_timestamp, 'batch_inference_' || inference_timestamp AS run_name,
           count(*) AS row_count, count(*) FILTER (predicted_fraud = 1) AS fraud_count,
           avg(predicted_fraud) AS predicted_fraud_ratio
    FROM stored_predictions GROUP BY ALL"""


def rethreshold_prediction_date(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    threshold: float = NEUTRAL_THRESHOLD,
) -> DataFrame:
    """Copy the stored predictions and apply a new threshold to one run date (default: latest)."""
    predictions_df = _read_predictions(spark, data_dir)
    output_dir = create_unique_folder(spark, "rethreshold")
    datasets.replace_dataset(predictions_df, output_dir, ["run_date"])
    if run_date := run_date or _get_latest_run_date(predictions_df):
        scoring.rethreshold(spark, output_dir, run_date, threshold)
    return datasets.read_dataset(spark, output_dir, predictions_df.schema)


RETHRESHOLDED_PREDICTIONS_SQL = """
    SELECT * REPLACE (if(run_date = max(run_date) OVER (), (fraud_probability >= 0.5)::INT,
                         predicted_fraud) AS predicted_fraud)
    FROM stored_predictions"""


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's current prediction by upserting the latest date over earlier ones."""
    predictions_df = _read_predictions(spark, data_dir)
    table_dir = create_unique_folder(spark, "current-predictions")
    latest_date = lit(_get_latest_run_date(predictions_df)).cast("date")
    scoring.upsert_current_predictions(
        predictions_df.filter(col("run_date") < latest_date), table_dir
    )
    return scoring.upsert_current_predictions(
        predictions_df.filter(col("run_date") == latest_date), table_dir
    )


CURRENT_PREDICTIONS_SQL = """
    SELECT *, count(DISTINCT run_date) OVER (PARTITION BY transaction_id) AS scored_dates,
           max(predicted_fraud) OVER (PARTITION BY transaction_id) = 1 AS ever_flagged
    FROM stored_predictions WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY run_date DESC, inference_timestamp DESC, fraud_probability DESC,
                 predicted_fraud DESC) = 1"""


def prediction_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose predicted label changed between consecutive scoring dates."""
    return predictions.find_prediction_changes(_read_predictions(spark, data_dir))


PREDICTION_CHANGES_SQL = """
    SELECT transaction_id, run_date, lag(run_date) OVER history AS previous_date, predicted_fraud
    FROM (SELECT transaction_id, run_date, max(predicted_fraud) AS predicted_fraud
          FROM stored_predictions WHERE transaction_id IS NOT NULL GROUP BY ALL)
    WINDOW history AS (PARTITION BY transaction_id ORDER BY run_date)
    QUALIFY predicted_fraud <> lag(predicted_fraud) OVER history"""


def prediction_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per run date against the landed labels."""
    landed_df = read_table(spark, data_dir, "landed_features")
    return predictions.daily_confusion_counts(
        _read_predictions(spark, data_dir), landed_df
    )


LABEL_AGREEMENT_SQL = """
    SELECT run_date, count(*) FILTER (truth IS NULL) AS unlabelled,
           count(*) FILTER (truth = 1 AND predicted_fraud = 1) AS tp,
           count(*) FILTER (truth = 0 AND predicted_fraud = 1) AS fp,
           count(*) FILTER (truth = 1 AND predicted_fraud = 0) AS fn,
           count(*) FILTER (truth = 0 AND predicted_fraud = 0) AS tn,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score
    FROM stored_predictions LEFT JOIN (
        SELECT transaction_id, max(is_fraudulent) AS truth FROM landed_features GROUP BY ALL
    ) USING (transaction_id)
    GROUP BY run_date"""


def unscored_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed payments that have never been scored."""
    landed_df = read_table(spark, data_dir, "landed_features")
    return predictions.find_unscored_payments(
        landed_df, _read_predictions(spark, data_dir)
    )


NEVER_SCORED_SQL = """
    SELECT transaction_id, count(*) AS landed_rows, min(event_date) AS first_event_date,
           coalesce(max(is_fraudulent), 0) = 1 AS labelled_fraud
    FROM landed_features ANTI JOIN stored_predictions USING (transaction_id)
    WHERE transaction_id IS NOT NULL GROUP BY transaction_id"""
