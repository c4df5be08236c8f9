"""Tests for the training jobs' held-out performance and logged metrics and artifacts."""

import json
from collections import Counter
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr

from swipewatch.functions.rules import FIVE_FLAGS
from swipewatch.models.boosting import TreeSettings
from swipewatch.models.registry import ModelRegistry
from swipewatch.models.run_log import RunLog
from swipewatch.operators.features import RISK_FEATURES
from swipewatch.plans import training, validation
from swipewatch.queries import training as queries
from swipewatch.queries.ingestion import DAILY_FLAGGED_MESSAGES_SQL, LEGACY_PAYMENTS_SQL
from swipewatch.queries.preparation import MODEL_READY_SQL, SCALED_FEATURES_SQL
from swipewatch.queries.scoring import score_landed_by_saved_model
from swipewatch.sources.tables import read_table, table_path
from tests.support import (
    f1_by_threshold,
    roc_auc,
    run_duckdb_sql,
    read_table_rows,
    collect_sorted,
)

FAST_TREE_SETTINGS = TreeSettings(trees=2, depth=2)


@pytest.fixture(scope="module")
def landed(data_dir):
    return read_table_rows(data_dir, "landed_features")


@pytest.fixture(scope="module")
def labelled(landed):
    return [row for row in landed if row["is_fraudulent"] is not None]


@pytest.fixture(scope="module")
def flags_auc(labelled):
    """Return the baseline ROC AUC of scoring by flag count, which a model should come close to."""
    return roc_auc(
        (row["is_fraudulent"], sum(row[f] or 0 for f in FIVE_FLAGS)) for row in labelled
    )


def pairs(rows, first="is_fraudulent", second="fraud_probability"):
    return [(row[first], row[second]) for row in rows]


def count_label_id_pairs(rows):
    return Counter(pairs(rows, second="transaction_id"))


def test_logistic_model_detects_held_out_rapid_payments(spark, data_dir):
    rows = queries.train_logistic_model(spark, data_dir).collect()
    prepared_rows = run_duckdb_sql(SCALED_FEATURES_SQL, data_dir).to_pylist()
    columns = "transaction_id", "rapid_transaction"
    assert Counter(pairs(rows, *columns)) == Counter(pairs(prepared_rows, *columns))
    held_out = [row for row in rows if row.split == "test"]
    assert abs(len(held_out) - 0.2 * len(rows)) <= 2 * len(rows) ** 0.5
    assert roc_auc(pairs(held_out, "rapid_transaction", "probability")) >= 0.99
    assert all(row.prediction == (row.probability > 0.5) for row in rows)


def test_hyperparameter_search_approaches_baseline_auc_and_selects_best_f1_threshold(
    spark, data_dir, labelled, flags_auc
):
    rows = queries.train_boosted_search(spark, data_dir).collect()
    assert count_label_id_pairs(rows) == count_label_id_pairs(labelled)
    held_out = pairs(row for row in rows if row.split == "test")
    class_counts = Counter(row.is_fraudulent for row in rows)
    assert Counter(label for label, _ in held_out) == {
        k: round(n / 5) for k, n in class_counts.items()
    }
    assert roc_auc(held_out) >= flags_auc - 0.05

    (threshold,) = {row.best_threshold for row in rows}
    f1_scores = f1_by_threshold(held_out)
    assert f1_scores[threshold] == pytest.approx(max(f1_scores.values()), abs=1e-5)
    assert all(
        row.predicted_fraud == (row.fraud_probability >= threshold) for row in rows
    )


def test_training_logs_params_metrics_and_artifacts(spark, awkward_dir, folder):
    source_path = table_path(awkward_dir, "landed_features")
    result = training.train_trees(
        spark, source_path, folder, "trees", [FAST_TREE_SETTINGS, TreeSettings(trees=3)]
    )
    logged_keys = {
        key for (key,) in collect_sorted(RunLog(spark, folder).entries(), "entry_key")
    }
    assert logged_keys >= {
        "features",
        "positive_weight",
        "depth",
        "best_threshold",
        "cross_validated_f1",
    }
    assert logged_keys >= {"precision", "recall", "f1_score", "roc_auc", "accuracy"}

    artifact_paths = Path(result.run.artifacts).glob("*.json")
    artifacts = {path.stem: json.loads(path.read_text()) for path in artifact_paths}
    assert tuple(artifacts["feature_map"].values()) == RISK_FEATURES
    assert tuple(artifacts["feature_importances"]) == RISK_FEATURES
    assert len(artifacts["search"]) == 2
    true_positives_df = result.scored.filter(
        "split = 'test' AND is_fraudulent = 1 AND predicted_fraud = 1"
    )
    assert (
        artifacts["confusion_matrix"]["actual_fraud"]["predicted_fraud"]
        == true_positives_df.count()
    )

    registry = ModelRegistry(spark, folder)
    assert registry.load_run(result.run.run_id) == result.version
    assert registry.load_archived(result.run.params["archive"]) == result.version.model


@pytest.mark.parametrize(
    "candidates", [[FAST_TREE_SETTINGS], [FAST_TREE_SETTINGS, TreeSettings()]]
)
def test_training_without_positive_labels_raises_and_marks_run_failed(
    spark, awkward_dir, folder, candidates
):
    negatives_df = read_table(spark, awkward_dir, "landed_features").filter(
        "is_fraudulent = 0"
    )
    negatives_df.write.parquet(f"{folder}/landed")
    with pytest.raises(ValueError, match="no positive row"):
        training.train_trees(spark, f"{folder}/landed", folder, candidates=candidates)
    assert collect_sorted(RunLog(spark, folder).runs(), "status") == [("FAILED",)]
    assert ModelRegistry(spark, folder).versions().isEmpty()


def test_training_pipeline_reports_consistent_metrics(
    spark, data_dir, landed, flags_auc
):
    (report,) = queries.prepare_train_notify(spark, data_dir).collect()
    class_counts = Counter(row["is_fraudulent"] for row in landed)
    test_negatives, test_positives = (
        round(class_counts[label] / 5) for label in (0, 1)
    )
    assert report.prepared_rows == len(landed)
    assert report.train_rows + report.test_rows == class_counts[0] + class_counts[1]
    assert report.test_positives == report.tp + report.fn == test_positives
    assert report.test_rows - test_positives == report.fp + report.tn == test_negatives
    assert report.positive_weight == (class_counts[0] - test_negatives) / (
        class_counts[1] - test_positives
    )
    assert report.f1_score == 2 * report.tp / (2 * report.tp + report.fp + report.fn)
    assert report.roc_auc >= flags_auc - 0.1


def test_end_to_end_pipeline_learns_ingested_labels(spark, data_dir):
    rows = queries.ingest_to_alert(spark, data_dir).collect()
    flagged_rows = run_duckdb_sql(DAILY_FLAGGED_MESSAGES_SQL, data_dir).to_pylist()
    assert Counter(pairs(rows, second="message_id")) == Counter(
        pairs(flagged_rows, second="message_id")
    )
    assert roc_auc(pairs(rows)) >= 0.95
    assert all(row.predicted_fraud == (row.fraud_probability >= 0.98) for row in rows)
    assert {row.alert for row in rows} == {
        np.mean([row.predicted_fraud for row in rows]) > 0.05
    }


def test_logistic_pipeline_scores_every_complete_legacy_payment(spark, awkward_dir):
    rows = queries.legacy_to_predictions(spark, awkward_dir).collect()
    complete_payments_sql = f"""
        SELECT transaction_id, user_id, amount, (count(*) OVER (
            PARTITION BY user_id, time_bucket(INTERVAL 5 MINUTE, timestamp_ts)) > 5)::INT AS rapid
        FROM ({LEGACY_PAYMENTS_SQL})
        WHERE COLUMNS(['transaction_id', 'user_id', 'amount', 'timestamp_ts']) IS NOT NULL"""
    expected = [
        tuple(row.values())
        for row in run_duckdb_sql(complete_payments_sql, awkward_dir).to_pylist()
    ]
    assert Counter(row[:4] for row in rows) == Counter(expected)
    assert set(pairs(rows, "rapid_transaction", "prediction")) == {(0, 0.0), (1, 1.0)}


def test_promoted_model_uses_its_trained_threshold(spark, data_dir, landed, flags_auc):
    rows = queries.score_at_trained_threshold(spark, data_dir).collect()
    assert count_label_id_pairs(rows) == count_label_id_pairs(landed)
    assert roc_auc(pairs(rows)) >= flags_auc - 0.05
    (threshold,) = {row.threshold for row in rows}
    assert threshold == min(
        row.fraud_probability for row in rows if row.predicted_fraud
    )
    assert threshold > max(
        row.fraud_probability for row in rows if not row.predicted_fraud
    )


def test_saved_pipeline_scores_every_landed_row(spark, data_dir, landed, flags_auc):
    rows = score_landed_by_saved_model(spark, data_dir).collect()
    assert count_label_id_pairs(rows) == count_label_id_pairs(landed)
    assert roc_auc(pairs(rows)) >= flags_auc - 0.05


def test_model_trained_on_historical_data_scores_latest_week(
    spark, data_dir, landed, flags_auc
):
    rows = queries.train_past_score_recent(spark, data_dir).collect()
    dated_rows = [row for row in landed if row["event_date"]]
    cutoff = max(row["event_date"] for row in dated_rows) - timedelta(days=6)
    assert count_label_id_pairs(rows) == count_label_id_pairs(
        row for row in dated_rows if row["event_date"] >= cutoff
    )
    assert roc_auc(pairs(rows)) >= flags_auc - 0.05


def test_recent_labels_do_not_leak_into_backtest(spark, awkward_dir):
    landed_df = read_table(spark, awkward_dir, "landed_features")
    flipped_label = expr(
        "if(event_date >= '2025-03-12', 1 - is_fraudulent, is_fraudulent)"
    )
    original_scores, flipped_label_scores = (
        collect_sorted(
            validation.backtest(df, settings=FAST_TREE_SETTINGS),
            "transaction_id",
            "fraud_probability",
        )
        for df in (landed_df, landed_df.withColumn("is_fraudulent", flipped_label))
    )
    assert original_scores and original_scores == flipped_label_scores


def test_out_of_fold_scores(spark, data_dir, labelled, flags_auc):
    rows = queries.cross_validated_scores(spark, data_dir).collect()
    assert count_label_id_pairs(rows) == count_label_id_pairs(labelled)
    assert roc_auc(pairs(rows)) >= flags_auc - 0.05
    label_fold_counts = Counter(pairs(rows, second="fold"))
    for label in (0, 1):
        assert np.ptp([label_fold_counts[label, fold] for fold in range(3)]) <= 1
    for fold, f1 in set(pairs(rows, "fold", "fold_f1")):
        flagged_labels = [
            r.is_fraudulent
            for r in rows
            if r.fold == fold and r.fraud_probability > 0.5
        ]
        assert f1 == pytest.approx(
            2 * sum(flagged_labels) / (len(flagged_labels) + label_fold_counts[1, fold])
        )


def test_combined_flag_importance_exceeds_any_other_feature(spark, data_dir):
    indices, names, importances = zip(
        *collect_sorted(queries.feature_importances(spark, data_dir))
    )
    assert (indices, names) == (tuple(range(9)), RISK_FEATURES)
    assert min(importances) >= 0 and sum(importances) == pytest.approx(1)
    assert sum(importances[:5]) > max(importances[5:])


def test_reloaded_model_produces_identical_scores(spark, data_dir, landed, flags_auc):
    rows = queries.model_save_reload(spark, data_dir).collect()
    assert count_label_id_pairs(rows) == count_label_id_pairs(landed)
    assert all(
        r.loaded_version == 2 and r.probability_before == r.probability_after
        for r in rows
    )
    assert roc_auc(pairs(rows, second="probability_after")) >= flags_auc - 0.05


def fit_reference_odds_ratios(prepared_rows):
    """Fit L2-regularized logistic regression by full-batch Newton's method and return odds ratios."""
    matrix = np.array(
        [
            list(row.values())
            for row in prepared_rows
            if row["is_fraudulent"] is not None
        ]
    )
    labels, features = matrix[:, -1], matrix[:, :-1]
    design_matrix = np.column_stack(
        [np.ones(len(features)), features / features.std(axis=0, ddof=1)]
    )
    coefficients = np.zeros(10)
    penalty = np.diag([0] + [0.01] * 9)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = (
            design_matrix.T @ (probabilities - labels) / len(features)
            + penalty @ coefficients
        )
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix / len(features) + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    return np.exp(coefficients).tolist()


def test_converged_logistic_fit_matches_reference_solution(spark, any_dir):
    odds_ratios = dict(queries.logistic_fit_converged(spark, any_dir).collect())
    prepared_rows = run_duckdb_sql(MODEL_READY_SQL, any_dir).to_pylist()
    expected = (
        pytest.approx(fit_reference_odds_ratios(prepared_rows), rel=1e-10)
        if prepared_rows
        else [None] * 10
    )
    assert [odds_ratios[term] for term in ("intercept", *RISK_FEATURES)] == expected
