"""Streaming jobs that raise alerts on individual payments and on the predicted fraud ratio."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from swipewatch.functions.fence import with_columns_no_pushdown
from swipewatch.models.classifiers import Classifier
from swipewatch.operators import features, predictions
from swipewatch.operators.evaluation import SERVING_THRESHOLD
from swipewatch.sources.versions import SnapshotTable
from swipewatch.streaming.feeds import Feed, append_to_parquet, foreach_batch

RATIO_SCHEMA = "run_date date, total_rows bigint, total_frauds bigint, fraud_ratio double, alert boolean"


def land_predicted_frauds(
    feed: Feed,
    model: Classifier,
    output: str,
    checkpoint: str,
    threshold: float = SERVING_THRESHOLD,
) -> DataFrame:
    """Score a feed of landed rows, and append those at or above the threshold."""
    features_df = features.scoring_features(feed.stream)
    alerts = (
        with_columns_no_pushdown(
            features_df, {"fraud_probability": model.probability()}
        )
        .filter(col("fraud_probability") >= threshold)
        .select("transaction_id", "user_id", "event_time", "fraud_probability")
    )
    return append_to_parquet(feed, alerts, output, checkpoint)


def track_fraud_ratio(
    feed: Feed, path: str, checkpoint: str, threshold: float = predictions.ALERT_RATIO
) -> DataFrame:
    """Maintain and return a table of the cumulative fraud ratio and alert flag per run date.

    Daily counts are kept in checkpointed state, so earlier predictions are never reread.
    """
    table = SnapshotTable(feed.stream.sparkSession, path, RATIO_SCHEMA)
    daily_ratios = predictions.fraud_ratio(feed.stream, ["run_date"])
    counts = daily_ratios.select("run_date", "row_count", "fraud_count")

    def write_snapshot(batch: DataFrame, load_id: str) -> None:
        table.update(predictions.cumulative_alerts(batch, threshold), load_id)

    feed.run(foreach_batch(counts, write_snapshot, checkpoint).outputMode("complete"))
    return table.read()
