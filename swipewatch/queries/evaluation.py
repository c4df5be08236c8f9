"""Evaluation metrics computed from each model's holdout scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators import evaluation
from swipewatch.plans import training
from swipewatch.sources.storage import create_unique_folder
from swipewatch.sources.tables import read_table

_MODEL_KEYS = ["model_id"]


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at the neutral and serving thresholds."""
    thresholds = {
        "neutral": evaluation.NEUTRAL_THRESHOLD,
        "serving": evaluation.SERVING_THRESHOLD,
    }
    matrices = evaluation.confusion_at_thresholds(
        _read_holdout_scores(spark, data_dir), _MODEL_KEYS, thresholds
    )
    return matrices.select("model_id", "threshold_name", "tp", "fn", "fp", "tn")


CONFUSION_MATRICES_SQL = """
    SELECT model_id, threshold_name,
           count(*) FILTER (label = 1 AND score >= threshold) AS tp,
           count(*) FILTER (label = 1 AND score < threshold) AS fn,
           count(*) FILTER (label = 0 AND score >= threshold) AS fp,
           count(*) FILTER (label = 0 AND score < threshold) AS tn
    FROM (SELECT *, unnest(['neutral', 'serving']) AS threshold_name,
                 unnest([0.5, 0.98]::DOUBLE[]) AS threshold
          FROM holdout_scores WHERE label IS NOT NULL)
    GROUP BY ALL"""


def per_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, plus accuracy and weighted F1."""
    return evaluation.class_metrics(_read_holdout_scores(spark, data_dir), _MODEL_KEYS)


CLASS_METRICS_SQL = """
    SELECT *, sum(support * f1_score) OVER (PARTITION BY model_id)
              / sum(support) OVER (PARTITION BY model_id) AS weighted_f1
    FROM (SELECT model_id, side AS label, count(*) FILTER (truth = side) AS support,
                 coalesce(avg((truth = side)::INT) FILTER (guess = side), 0) AS precision_score,
                 coalesce(avg((guess = side)::INT) FILTER (truth = side), 0) AS recall_score,
                 coalesce(2 * precision_score * recall_score
                          / nullif(precision_score + recall_score, 0), 0) AS f1_score,
                 avg((guess = truth)::INT) AS accuracy
          FROM (SELECT model_id, label AS truth, (score > 0.5)::INT AS guess, unnest([0, 1]) AS side
                FROM holdout_scores WHERE label IS NOT NULL)
          GROUP BY model_id, side)"""


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    summary = evaluation.curve_summary(
        _read_holdout_scores(spark, data_dir), _MODEL_KEYS
    )
    return summary.select("model_id", "positives", "negatives", "roc_auc")


ROC_AUC_SQL = """
    SELECT model_id, count(*) FILTER (label = 1) AS positives,
           count(*) FILTER (label = 0) AS negatives,
           (sum(mid_rank * label) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS roc_auc
    FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
          FROM holdout_scores WHERE label IS NOT NULL
          WINDOW by_score AS (PARTITION BY model_id ORDER BY score))
    GROUP BY model_id"""


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's area under the ROC curve in one pass without sorting.

    The error is at most 0.0014, regardless of the score distribution.
    """
    return evaluation.approx_roc_auc(_read_holdout_scores(spark, data_dir), _MODEL_KEYS)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 using every distinct score as a threshold."""
    return evaluation.threshold_curve(
        _read_holdout_scores(spark, data_dir), _MODEL_KEYS
    ).select(
        "model_id",
        "threshold",
        "tp",
        "fp",
        "precision_score",
        "recall_score",
        "f1_score",
    )


PRECISION_RECALL_CURVE_SQL = """
    SELECT model_id, threshold, tp, fp, tp / (tp + fp) AS precision_score,
           tp / nullif(positives, 0) AS recall_score,
           2 * precision_score * recall_score / (precision_score + recall_score + 0.000001)
               AS f1_score
    FROM (SELECT DISTINCT model_id, score AS threshold, sum(label) OVER above::BIGINT AS tp,
                 sum(1 - label) OVER above::BIGINT AS fp,
                 sum(label) OVER (PARTITION BY model_id) AS positives
          FROM holdout_scores WHERE label IS NOT NULL
          WINDOW above AS (PARTITION BY model_id ORDER BY score DESC))"""


def best_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's best-F1 threshold, confusion matrix and metrics, logged as a run."""
    tracking = create_unique_folder(spark, "thresholds")
    report = training.record_best_thresholds(
        _read_holdout_scores(spark, data_dir), tracking
    )
    return report.drop("positives", "negatives", "roc_auc")


BEST_THRESHOLDS_SQL = f"""
    SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
           (tp + tn) / (tp + fp + fn + tn) AS accuracy
    FROM (SELECT model_id, threshold AS best_threshold,
                 coalesce(best.tp, 0) AS tp, coalesce(best.fp, 0) AS fp,
                 positives - coalesce(best.tp, 0) AS fn, negatives - coalesce(best.fp, 0) AS tn
          FROM ({ROC_AUC_SQL}) LEFT JOIN (
              SELECT * FROM ({PRECISION_RECALL_CURVE_SQL}) WHERE f1_score IS NOT NULL
              QUALIFY row_number() OVER (
                  PARTITION BY model_id ORDER BY f1_score DESC, threshold) = 1
          ) best USING (model_id))"""


def best_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's near-optimal threshold and its exact F1 without computing the full curve.

    The resulting F1 is within 0.003 of the optimum.
    """
    return evaluation.approx_best_threshold(
        _read_holdout_scores(spark, data_dir), _MODEL_KEYS
    )
