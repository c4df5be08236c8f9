"""Test batch job outputs, logging and validation, and stage failure handling in job chains."""

import logging
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler

from swipewatch.models.boosting import TreeSettings
from swipewatch.models.classifiers import LogisticModel
from swipewatch.models.registry import ModelRegistry
from swipewatch.models.run_log import RunLog
from swipewatch.models.supplied import SuppliedModel
from swipewatch.operators import features, runs
from swipewatch.operators.scaling import FeatureScaler
from swipewatch.plans import chains, monitoring, preparation, scoring, training
from swipewatch.plans.chains import Locations
from swipewatch.queries.monitoring import monitor_fraud_ratio
from swipewatch.sources import datasets
from swipewatch.sources.tables import read_table, table_path
from tests.support import fail_first_calls, get_file_mtimes, collect_sorted

MONDAY = datetime(2025, 3, 3, 2)
TUESDAY = datetime(2025, 3, 4, 2)


@pytest.fixture
def at(folder, awkward_dir):
    return Locations.below(folder, landed=table_path(awkward_dir, "landed_features"))


@pytest.fixture
def stored(spark, awkward_dir):
    return read_table(spark, awkward_dir, "stored_predictions")


def test_inspection_logs_schema_sample_rows_and_columns_with_nulls(spark, caplog):
    df = spark.range(7).selectExpr("repeat('x', 90) AS text", "nullif(id, 6) AS gappy")
    with caplog.at_level(logging.INFO, "swipewatch"):
        preparation.inspect_dataset(df, "sample")
    assert "gappy: long" in caplog.text
    assert caplog.text.count("x" * 90) == 5
    assert "sample has 7 rows; columns with nulls: ['gappy']" in caplog.text


def test_burst_features_are_saved_as_vectors_with_scaler(spark, awkward_dir, folder):
    preparation.prepare_burst_features(
        read_table(spark, awkward_dir, "card_transactions"), folder
    )
    prepared_df = spark.read.parquet(folder)
    scaler = StandardScaler(inputCol="features_vector", outputCol="expected").fit(
        prepared_df
    )
    for row in scaler.transform(prepared_df).collect():
        assert list(row.features_vector) == [
            row[name] for name in features.BURST_FEATURES
        ]
        assert list(row.scaled_features) == pytest.approx(list(row.expected))
        assert (row.amount_imputed, row.user_tx_count_imputed) == (
            row.amount,
            row.user_tx_count,
        )
    saved_scaler = FeatureScaler.load(spark, f"{folder}/{preparation.SCALING_FILE}")
    assert list(saved_scaler.deviations.values()) == pytest.approx(list(scaler.std))


def test_new_payments_use_scaler_from_training_run(spark, awkward_dir, at):
    payments_df = read_table(spark, awkward_dir, "card_transactions")
    with RunLog(spark, at.tracking).start_run("trials", "by hand") as run:
        run.save_json("scaling", {"amount": 400.0})
    unit_threshold_model = LogisticModel(("amount",), -1.0, (1.0,))
    ModelRegistry(spark, at.tracking).register(
        "large", unit_threshold_model, run.run_id
    )
    scored_df = scoring.score_new_payments(
        payments_df, at.tracking, run.run_id, at.predictions
    )
    predictions_df = scored_df.selectExpr("amount > 400", "prediction").distinct()
    assert collect_sorted(predictions_df) == [(False, 0.0), (True, 1.0)]


def test_constant_feature_scales_to_zero(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr("0.1D AS flat")
    assert collect_sorted(FeatureScaler.fit(df, ["flat"]).apply(df).distinct()) == [
        (0.1, 0.0)
    ]


def test_require_scorable_reports_missing_columns_and_empty_input(spark, awkward_dir):
    landed_df = read_table(spark, awkward_dir, "landed_features")
    features.require_scorable(landed_df, "landed")
    with pytest.raises(
        ValueError, match="columns: transaction_id, hour_of_day, day_of_week$"
    ):
        features.require_scorable(
            landed_df.drop("event_time", "transaction_id"), "landed"
        )
    with pytest.raises(ValueError, match="empty: landed"):
        features.require_scorable(landed_df.limit(0), "landed")


def test_scoring_with_unknown_run_id_fails(spark, awkward_dir, at):
    with pytest.raises(LookupError, match="no-such-run"):
        scoring.score_scaled_payments(
            spark, awkward_dir, "no-such-run", at.landed, at.predictions
        )


def test_scoring_overwrites_only_its_date_partition_and_logs_run(
    spark, awkward_dir, at
):
    def score(run_time):
        return chains.inference_chain(
            spark, at, run_time=run_time, registry=awkward_dir
        )

    score(MONDAY)
    monday_mtimes = get_file_mtimes(f"{at.predictions}/run_date=2025-03-03")
    score(TUESDAY)
    row_count = spark.read.parquet(at.landed).count()
    assert collect_sorted(score(TUESDAY), "run_date", "row_count", "rescored") == [
        (MONDAY.date(), row_count, False),
        (TUESDAY.date(), row_count, True),
    ]
    assert get_file_mtimes(f"{at.predictions}/run_date=2025-03-03") == monday_mtimes
    logged_counts_df = (
        RunLog(spark, at.tracking).entries().filter("entry_key = 'row_count'")
    )
    assert collect_sorted(logged_counts_df, "number_value") == [(row_count,)] * 3


def test_scoring_supports_saved_spark_ml_models(spark, at, folder):
    features_df = features.risk_features(spark.read.parquet(at.landed))
    assembler = VectorAssembler(
        inputCols=list(features.RISK_FEATURES), outputCol="inputs"
    )
    gbt = GBTClassifier(
        featuresCol="inputs", labelCol=features.RISK_LABEL, maxIter=2, maxDepth=2
    )
    pipeline = Pipeline(stages=[assembler, gbt]).fit(
        features.filter_labelled(features_df)
    )
    expected = sorted(
        row.probability[1] for row in pipeline.transform(features_df).collect()
    )

    for name, model in (("bare", pipeline.stages[-1]), ("pipeline", pipeline)):
        model.save(f"{folder}/{name}")
        loaded_model = SuppliedModel.load(spark, f"{folder}/{name}")
        chains.inference_chain(spark, at, loaded_model, run_time=MONDAY)
        predictions_df = spark.read.parquet(f"{at.predictions}/run_date=2025-03-03")
        assert sorted(
            row.fraud_probability for row in predictions_df.collect()
        ) == pytest.approx(expected)
    model_names_df = (
        RunLog(spark, at.tracking).entries().filter("entry_key = 'model_name'")
    )
    assert collect_sorted(model_names_df, "text_value") == [
        (f"{folder}/bare",),
        (f"{folder}/pipeline",),
    ]

    assembler.save(f"{folder}/assembler")
    with pytest.raises(ValueError, match="VectorAssembler .* gives no probabilities"):
        SuppliedModel.load(spark, f"{folder}/assembler")


def test_rethreshold_is_idempotent_and_preserves_other_partitions(
    spark, stored, folder
):
    datasets.replace_dataset(stored, folder, ["run_date"])
    other_mtimes = get_file_mtimes(f"{folder}/run_date=2025-03-09")
    first_result = collect_sorted(
        scoring.rethreshold(spark, folder, date(2025, 3, 10), 0.5)
    )
    assert (
        collect_sorted(scoring.rethreshold(spark, folder, date(2025, 3, 10), 0.5))
        == first_result
    )
    assert (
        other_mtimes
        and get_file_mtimes(f"{folder}/run_date=2025-03-09") == other_mtimes
    )


def test_prediction_upsert_is_idempotent_and_order_independent(stored, folder):
    expected = collect_sorted(
        scoring.upsert_current_predictions(stored, f"{folder}/at-once")
    )
    newer_df = stored.filter("run_date > '2025-03-12'")
    older_df = stored.filter("run_date <= '2025-03-12'")
    for batch_df in (newer_df, older_df, newer_df):
        merged_df = scoring.upsert_current_predictions(batch_df, f"{folder}/in-parts")
    assert collect_sorted(merged_df) == expected


@pytest.mark.parametrize(
    ("frauds", "notices"), [(5, []), (6, ["6.00% of 100", "is 5.00%"])]
)
def test_monitor_alerts_only_when_fraud_ratio_exceeds_threshold(
    spark, folder, frauds, notices
):
    predictions_df = spark.range(100).selectExpr(
        f"int(id < {frauds}) AS predicted_fraud", "0.5D AS fraud_probability"
    )
    assert monitoring.monitor(predictions_df, folder).first().alert == bool(notices)
    bodies = [row.body for row in RunLog(spark, folder).notices().collect()]
    assert len(bodies) == bool(notices) and all(
        substring in bodies[0] for substring in notices
    )


def test_monitor_fails_when_predictions_are_missing(spark, folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        monitor_fraud_ratio(spark, folder)


def test_rebuilding_run_log_does_not_duplicate_runs(spark, stored, folder):
    monitoring.rebuild_scoring_runs(stored.filter("run_date < '2025-03-12'"), folder)
    run_names = collect_sorted(
        monitoring.rebuild_scoring_runs(stored, folder), "run_name"
    )
    run_log = RunLog(spark, folder)
    assert collect_sorted(run_log.runs(), "run_name") == run_names
    assert run_log.entries().count() == 3 * len(run_names)
    assert runs.rank_runs_by_recency(
        run_log.runs(), scoring.SCORING_EXPERIMENT
    ).count() == len(run_names)
    assert runs.rank_runs_by_recency(run_log.runs(), "unknown").isEmpty()


def test_thresholds_are_logged_once_with_their_confusion_matrices(
    spark, awkward_dir, folder
):
    holdout_df = read_table(spark, awkward_dir, "holdout_scores")
    training.record_best_thresholds(holdout_df, folder)
    report = training.record_best_thresholds(
        holdout_df.filter("model_id = 1"), folder
    ).first()
    keys = collect_sorted(
        RunLog(spark, folder).entries(), "run_id", "kind", "entry_key"
    )
    assert len(keys) == len(set(keys)) and len({run_id for run_id, _, _ in keys}) == 4
    matrices_df = RunLog(spark, folder).confusion_matrices()
    true_positives = collect_sorted(
        matrices_df, "model_id", "confusion_matrix.actual_fraud.predicted_fraud"
    )
    assert len(true_positives) == 4 and true_positives[0] == (1, report.tp)


@pytest.mark.parametrize("model_ready", ["ws/predictions/", "ws"])
def test_overlapping_pipeline_paths_are_rejected(model_ready):
    with pytest.raises(ValueError, match="lies within"):
        Locations.below("ws", model_ready=model_ready)


def test_chain_retries_failed_stage_once(spark, at, monkeypatch):
    calls = fail_first_calls(monkeypatch, preparation, "prepare_risk_features", times=1)
    chains.training_chain(spark, at, candidates=[TreeSettings(trees=1, depth=1)])
    assert len(calls) == 2
    assert collect_sorted(RunLog(spark, at.tracking).notices(), "subject") == [
        ("Training finished",)
    ]


def test_second_failure_aborts_training_chain_without_notification(
    spark, at, monkeypatch
):
    calls = fail_first_calls(monkeypatch, training, "train_trees", times=2)
    with pytest.raises(OSError):
        chains.training_chain(spark, at)
    assert len(calls) == 2 and RunLog(spark, at.tracking).notices().isEmpty()


def test_monitoring_is_skipped_when_scoring_fails(spark, at, monkeypatch):
    monitor_calls = fail_first_calls(monkeypatch, monitoring, "monitor", times=0)
    with pytest.raises(LookupError, match="Production"):
        chains.inference_chain(spark, at)
    assert not monitor_calls
    assert (
        collect_sorted(RunLog(spark, at.tracking).runs(), "status") == [("FAILED",)] * 2
    )
