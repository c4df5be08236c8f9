"""Monitoring jobs for stored predictions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, md5

from swipewatch.models.run_log import RunLog
from swipewatch.operators.predictions import ALERT_RATIO, fraud_ratio
from swipewatch.plans.scoring import SCORING_EXPERIMENT, SCORING_RUN_PREFIX
from swipewatch.sources import storage
from swipewatch.sources.tables import create_small_df

log = logging.getLogger(__name__)


def monitor(
    predictions: DataFrame, tracking: str, threshold: float = ALERT_RATIO
) -> DataFrame:
    """Return the predicted fraud ratio as one row; record an alert if it exceeds the threshold."""
    spark = predictions.sparkSession
    status_df = fraud_ratio(predictions).select(
        "row_count",
        "fraud_count",
        "fraud_ratio",
        lit(float(threshold)).alias("threshold"),
        (col("fraud_ratio") > threshold).alias("alert"),
    )
    status = status_df.first()
    log.info(
        "Predicted fraud ratio: %.4f over %d rows", status.fraud_ratio, status.row_count
    )
    if status.alert:
        RunLog(spark, tracking).record_notice(
            "Predicted fraud is above its threshold",
            f"{status.fraud_ratio:.2%} of {status.row_count} predictions say fraud; "
            f"the threshold is {threshold:.2%}.",
        )
    return create_small_df(spark, [status], status_df.schema)


def rebuild_scoring_runs(predictions: DataFrame, tracking: str) -> DataFrame:
    """Summarize predictions per scoring run and backfill runs missing from the run log."""
    run_log = RunLog(predictions.sparkSession, tracking)
    summary = storage.checkpoint_reliably(
        fraud_ratio(predictions, ["run_date", "inference_timestamp"]).select(
            "run_date",
            "inference_timestamp",
            concat(lit(SCORING_RUN_PREFIX), "inference_timestamp").alias("run_name"),
            "row_count",
            "fraud_count",
            col("fraud_ratio").alias("predicted_fraud_ratio"),
        )
    )
    finished_runs = (
        run_log.runs().filter(col("status") == "FINISHED").select("run_name").distinct()
    )
    missing_runs = summary.join(finished_runs, "run_name", "left_anti")
    run_log.record_results(
        missing_runs.withColumn("run_id", md5(concat_ws("/", "run_date", "run_name"))),
        SCORING_EXPERIMENT,
        params={"run_date": "run_date"},
        metrics={name: name for name in ("row_count", "predicted_fraud_ratio")},
    )
    return summary
