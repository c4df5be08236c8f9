"""Jobs that run batch scoring and maintain the stored predictions."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnull, lit, size

from swipewatch.models.classifiers import Classifier, LogisticModel
from swipewatch.models.registry import ModelRegistry
from swipewatch.models.run_log import RunLog, utc_now
from swipewatch.models.supplied import SuppliedModel
from swipewatch.operators import features, predictions, quality, review
from swipewatch.operators.evaluation import SERVING_THRESHOLD
from swipewatch.operators.predictions import apply_threshold
from swipewatch.operators.scaling import FeatureScaler, scaled_name
from swipewatch.plans.training import TREE_MODEL
from swipewatch.sources import datasets
from swipewatch.sources.versions import DeltaTable

SCORING_EXPERIMENT = "batch_scoring"
SCORING_RUN_PREFIX = "batch_inference_"

# Sentinel value: use the best-F1 threshold from the model's training run.
TRAINED_THRESHOLD = "trained"

_PASSTHROUGH_COLUMNS = ("transaction_id", "user_id", "amount", features.BURST_LABEL)


def score_scaled_payments(
    spark: SparkSession, registry: str, run_id: str, model_ready: str, output: str
) -> DataFrame:
    """Overwrite ``output`` with predictions from a training run's logistic model."""
    model = ModelRegistry(spark, registry).load_run(run_id).model
    scaled = spark.read.parquet(model_ready)
    quality.require_columns(
        scaled, [*_PASSTHROUGH_COLUMNS, *map(scaled_name, model.features)]
    )
    quality.require_rows(scaled, model_ready)
    return _write_predictions(scaled, model, output)


def score_new_payments(
    payments: DataFrame, tracking: str, run_id: str, output: str
) -> DataFrame:
    """Score raw payments like :func:`score_scaled_payments`, using the training run's scaler."""
    spark = payments.sparkSession
    model = ModelRegistry(spark, tracking).load_run(run_id).model
    scaler = FeatureScaler(RunLog(spark, tracking).artifact(run_id, "scaling"))
    return _write_predictions(
        scaler.apply(features.burst_features(payments)), model, output
    )


def score_landed(
    spark: SparkSession,
    landed: str,
    output: str,
    *,
    tracking: str,
    registry: str | None = None,
    model: str | SuppliedModel = TREE_MODEL,
    stage: str = "Production",
    run_time: datetime | None = None,
    threshold: float | str = SERVING_THRESHOLD,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score all landed rows, write them to the run date's partition and log the run.

    ``model`` is an externally trained model or a registered model name. For a name, the latest
    version in ``stage`` is loaded from ``registry``, which defaults to the tracking directory.
    Only the run date's partition of ``output`` is overwritten, and its rows are returned.
    ``run_time`` is interpreted as UTC and defaults to now. ``threshold`` is a probability or
    :data:`TRAINED_THRESHOLD`. ``keep`` lists additional columns to write.
    """
    is_supplied = isinstance(model, SuppliedModel)
    registry = registry or tracking
    if is_supplied and threshold == TRAINED_THRESHOLD:
        raise ValueError(
            "A supplied model has no training run to take a threshold from"
        )
    run_time = run_time or utc_now()
    inference_timestamp = int(run_time.replace(tzinfo=timezone.utc).timestamp())
    run_name = f"{SCORING_RUN_PREFIX}{inference_timestamp}"
    with RunLog(spark, tracking).start_run(SCORING_EXPERIMENT, run_name) as run:
        model_name = model.name if is_supplied else model
        run.params.update(input_path=landed, output_path=output, model_name=model_name)
        features_df = features.scoring_features(spark.read.parquet(landed))
        if is_supplied:
            scored = model.score(features_df)
        else:
            version = ModelRegistry(spark, registry).load(model_name, stage)
            if threshold == TRAINED_THRESHOLD:
                threshold = float(
                    RunLog(spark, registry).param(version.run_id, "best_threshold")
                )
            run.params.update(stage=stage, model_version=version.version)
            scored = features_df.withColumn(
                "fraud_probability", version.model.probability()
            )
        run.params.update(threshold=threshold)

        predictions_df = scored.select(
            *keep,
            "transaction_id",
            apply_threshold(col("fraud_probability"), threshold).alias(
                "predicted_fraud"
            ),
            "fraud_probability",
            lit(inference_timestamp).cast("int").alias("inference_timestamp"),
        )
        stored = datasets.replace_partition(
            predictions_df, output, "run_date", run_time.date()
        )
        totals = (
            predictions.fraud_ratio(stored).select("row_count", "fraud_ratio").first()
        )
        run.metrics.update(
            row_count=totals.row_count, predicted_fraud_ratio=totals.fraud_ratio
        )
    return stored


def rethreshold(
    spark: SparkSession, output: str, run_date: date, threshold: float
) -> DataFrame:
    """Apply a new threshold to one date's predictions, overwrite that partition and return it."""
    stored = spark.read.parquet(f"{output}/run_date={run_date}")
    updated = stored.withColumn(
        "predicted_fraud", apply_threshold(col("fraud_probability"), threshold)
    )
    return datasets.replace_partition(updated, output, "run_date", run_date)


def upsert_current_predictions(new_predictions: DataFrame, path: str) -> DataFrame:
    """Upsert into the current predictions table (one row per payment) and return the table.

    Only the payments in ``new_predictions`` are written, and the merge is idempotent.
    """
    changes = predictions.current_predictions(new_predictions)
    table = DeltaTable(
        new_predictions.sparkSession, path, changes.schema, predictions.merge_current
    )
    table.add(changes, uuid.uuid4().hex)
    return table.read().select(
        "transaction_id",
        *predictions.RECENCY_ORDER,
        size("run_dates").cast("long").alias("scored_dates"),
        "ever_flagged",
    )


def compare_null_handling(landed: DataFrame, model: Classifier) -> DataFrame:
    """Score rows that have null features both before and after filling the nulls with 0."""
    feature_names = list(features.RISK_FEATURES)
    null_count = sum(isnull(name).cast("int") for name in feature_names)
    unfilled_score = col("probability_unfilled")
    filled_score = col("probability_filled")
    probability = model.probability()
    return (
        features.scoring_features(landed)
        .withColumn("null_features", null_count)
        .filter(col("null_features") > 0)
        .withColumn("probability_unfilled", probability)
        .fillna(0, subset=feature_names)
        .withColumn("probability_filled", probability)
        .select(
            "transaction_id",
            "null_features",
            unfilled_score,
            filled_score,
            (apply_threshold(unfilled_score) != apply_threshold(filled_score)).alias(
                "decision_changes"
            ),
        )
    )


def compare_models(
    landed: DataFrame, production: Classifier, staging: Classifier
) -> DataFrame:
    """Return row and label counts and the mean absolute score difference per prediction pair."""
    production_score = col("_production")
    staging_score = col("_staging")
    return (
        features.scoring_features(landed)
        .withColumns(
            {"_production": production.probability(), "_staging": staging.probability()}
        )
        .groupBy(
            apply_threshold(production_score).alias("production_fraud"),
            apply_threshold(staging_score).alias("staging_fraud"),
        )
        .agg(
            *review.label_count_aggregates(),
            avg(F.abs(production_score - staging_score)).alias("mean_gap"),
        )
    )


def _write_predictions(
    scaled: DataFrame, model: LogisticModel, output: str
) -> DataFrame:
    prediction = (model.log_odds() > 0).cast("double").alias("prediction")
    return datasets.replace_dataset(
        scaled.select(*_PASSTHROUGH_COLUMNS, prediction), output
    )
