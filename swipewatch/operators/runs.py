"""Reports on the runs and entries of a run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

from swipewatch.operators.ordering import with_positions, with_running_sums
from swipewatch.operators.skew import look_up
from swipewatch.sources.storage import checkpoint_reliably

# Maps each report column to the metric key logged during training.
REPORTED_METRICS = {
    "precision_score": "precision",
    "recall_score": "recall",
    "f1_score": "f1_score",
    "roc_auc": "roc_auc",
}


def rank_runs_by_recency(runs: DataFrame, experiment: str | None = None) -> DataFrame:
    """Rank each experiment's active runs, latest first, optionally filtered to one experiment."""
    active_runs = _filter_active_runs(runs).select(
        "run_id", "experiment", "status", "start_time"
    )
    if experiment is not None:
        active_runs = active_runs.filter(col("experiment") == experiment)
    ranked = with_positions(active_runs, ["experiment"], [desc("start_time"), "run_id"])
    return ranked.withColumnsRenamed(
        {"position": "run_position", "group_size": "experiment_runs"}
    )


def get_final_metrics(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each active run's latest model type and metrics, with an F1 rank if it finished."""
    latest_values = (
        entries.filter(col("entry_key").isin("model_type", *REPORTED_METRICS.values()))
        .groupBy("run_id")
        .agg(
            _latest_logged_value("param", "model_type", "text_value").alias(
                "model_type"
            ),
            *[
                _latest_logged_value("metric", key, "number_value").alias(name)
                for name, key in REPORTED_METRICS.items()
            ],
        )
    )
    run_metrics = (
        _filter_active_runs(runs)
        .select("run_id", "experiment", "status")
        .join(latest_values, "run_id", "left")
    )
    finished_f1 = when(col("status") == "FINISHED", col("f1_score"))
    report = checkpoint_reliably(run_metrics.withColumn("_f1", finished_f1))

    join_keys = ["experiment", "_f1"]
    f1_counts = report.filter(col("_f1").isNotNull()).groupBy(*join_keys).count()
    cumulative_counts = with_running_sums(
        f1_counts, ["experiment"], [desc("_f1")], ["count"]
    )
    return look_up(report, cumulative_counts, join_keys).select(
        *run_metrics.columns, (col("count_before") + 1).alias("f1_rank")
    )


def _filter_active_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(col("lifecycle") == "active")


def _latest_logged_value(kind: str, key: str, value_col: str) -> Column:
    """Return an aggregate for the latest non-null value, breaking ties by the greatest value."""
    is_match = (
        (col("kind") == kind) & (col("entry_key") == key) & col(value_col).isNotNull()
    )
    return F.max(when(is_match, struct("logged_at", value_col)))[value_col]
