"""Jobs that train a model, evaluate it on a holdout set, log the run and register the model."""

from __future__ import annotations

import math
import platform
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, md5, struct, to_json

from swipewatch.models.boosting import FittedTrees, TreeSettings, fit_trees
from swipewatch.models.logistic import fit_logistic, fit_to_optimum
from swipewatch.models.registry import ModelRegistry, ModelVersion
from swipewatch.models.run_log import Run, RunLog
from swipewatch.models.search import search
from swipewatch.operators import evaluation, features, quality, splits
from swipewatch.operators.features import (
    BURST_FEATURES,
    BURST_LABEL,
    RISK_FEATURES,
    RISK_LABEL,
)
from swipewatch.operators.predictions import apply_threshold
from swipewatch.operators.scaling import FeatureScaler, scaled_name
from swipewatch.plans.preparation import SCALING_FILE
from swipewatch.sources import storage
from swipewatch.sources.tables import create_small_df

LOGISTIC_MODEL = "burst_logistic"
TREE_MODEL = "card_risk_trees"


@dataclass(frozen=True)
class Training:
    """A registered model, its training run, and the input rows with split and score columns."""

    version: ModelVersion
    run: Run
    scored: DataFrame


def train_logistic(
    spark: SparkSession,
    model_ready: str,
    tracking: str,
    model_name: str = LOGISTIC_MODEL,
) -> Training:
    """Train a rapid-payment classifier on a random 80% split of the scaled burst features."""
    required_columns = [
        "transaction_id",
        BURST_LABEL,
        *map(scaled_name, BURST_FEATURES),
    ]
    with RunLog(spark, tracking).start_run("burst_baseline", model_name) as run:
        features_df = spark.read.parquet(model_ready)
        quality.require_columns(features_df, required_columns)
        quality.require_rows(features_df, model_ready)
        split_df = splits.checkpoint_random_split(features_df.select(*required_columns))
        model = fit_logistic(_part(split_df, "train"), BURST_FEATURES, BURST_LABEL)
        scored = split_df.withColumn("probability", model.probability())

        holdout = _checkpoint_holdout_scores(scored, BURST_LABEL, "probability")
        run.params.update(model_type="logistic", features=",".join(BURST_FEATURES))
        run.metrics["roc_auc"] = evaluation.curve_summary(holdout, []).first().roc_auc
        for row in evaluation.class_metrics(holdout, []).collect():
            run.metrics[f"precision_label_{row.label}"] = row.precision_score
            run.metrics[f"recall_label_{row.label}"] = row.recall_score
            if row.label == 1:
                run.metrics.update(_logged_metrics(row), weighted_f1=row.weighted_f1)
        run.save_json(
            "scaling",
            FeatureScaler.load(spark, f"{model_ready}/{SCALING_FILE}").deviations,
        )
        version = ModelRegistry(spark, tracking).register(model_name, model, run.run_id)
    is_rapid = col("probability") > evaluation.NEUTRAL_THRESHOLD
    return Training(
        version, run, scored.withColumn("prediction", is_rapid.cast("double"))
    )


def train_trees(
    spark: SparkSession,
    source: str,
    tracking: str,
    model_name: str = TREE_MODEL,
    candidates: Sequence[TreeSettings] = (TreeSettings(),),
    stage: str = "None",
) -> Training:
    """Train a boosted-tree fraud classifier on a stratified 80% split of the labelled rows.

    ``source`` holds landed or model-ready rows. Given multiple ``candidates``, e.g. from
    :func:`~swipewatch.models.search.sample_tree_params`, the best by cross-validated F1 is used.
    The 20% holdout set is used to select the decision threshold and compute the metrics.
    """
    with RunLog(spark, tracking).start_run("card_risk_training", model_name) as run:
        features_df = features.risk_features(spark.read.parquet(source))
        id_columns = (
            ["transaction_id"] if "transaction_id" in features_df.columns else []
        )
        split_df = splits.with_stratified_split(
            features_df.select(*id_columns, *RISK_FEATURES, RISK_LABEL)
        )
        fitted = _fit_best_model(run, _part(split_df, "train"), candidates)

        scored = split_df.withColumn("fraud_probability", fitted.ensemble.probability())
        summary = evaluation.curve_summary(
            _checkpoint_holdout_scores(scored, RISK_LABEL, "fraud_probability"), []
        )
        result = summary.select("*", evaluation.named_confusion_matrix()).first()
        run.params["best_threshold"] = result.best_threshold
        run.metrics.update(_logged_metrics(result), roc_auc=result.roc_auc)
        run.metrics.update(
            {name: result[name] for name in evaluation.CONFUSION_COLUMNS}
        )
        run.save_json(
            "confusion_matrix", result.confusion_matrix.asDict(recursive=True)
        )
        version = register_tree_model(
            run, ModelRegistry(spark, tracking), model_name, fitted, stage
        )

    threshold = lit(result.best_threshold).cast("double")
    prediction = coalesce(apply_threshold(col("fraud_probability"), threshold), lit(0))
    predictions_df = scored.withColumns(
        {"best_threshold": threshold, "predicted_fraud": prediction}
    )
    return Training(version, run, predictions_df)


def register_tree_model(
    run: Run,
    registry: ModelRegistry,
    model_name: str,
    fitted: FittedTrees,
    stage: str = "None",
) -> ModelVersion:
    """Log training parameters and feature importances, then archive and register the model."""
    run.params.update(
        asdict(fitted.settings),
        model_type="boosted_trees",
        features=",".join(RISK_FEATURES),
        positive_weight=fitted.classes.positive_weight(),
        train_rows=sum(fitted.classes),
        python_version=platform.python_version(),
        spark_version=run.spark.version,
    )
    run.save_json("feature_map", dict(enumerate(RISK_FEATURES)))
    run.save_json("feature_importances", fitted.importances)
    run.params["archive"] = registry.archive(model_name, fitted.ensemble, run.started)
    return registry.register(model_name, fitted.ensemble, run.run_id, stage)


def record_best_thresholds(holdout: DataFrame, tracking: str) -> DataFrame:
    """Select each model's best-F1 threshold and log it with its metrics and confusion matrix."""
    report = storage.checkpoint_reliably(
        evaluation.curve_summary(holdout, ["model_id"])
    )
    run_log = RunLog(holdout.sparkSession, tracking)
    metrics = {name: name for name in ("f1_score", "accuracy", "roc_auc")}
    metrics.update(precision="precision_score", recall="recall_score")
    # The run ID is a hash of the results, so a new run is logged only if the holdout set changes.
    runs = report.withColumns(
        {
            "run_id": md5(
                to_json(
                    struct("model_id", "best_threshold", *evaluation.CONFUSION_COLUMNS)
                )
            ),
            "run_name": concat(lit("threshold_of_model_"), "model_id"),
        }
    )
    params = {name: name for name in ("model_id", "best_threshold")}
    run_log.record_results(runs, "threshold_selection", params, metrics)
    matrices = runs.select("run_id", "model_id", evaluation.named_confusion_matrix())
    run_log.add_unseen_runs("confusion_matrices", matrices)
    return report


def compute_odds_ratios(landed: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Fit an L2-regularized logistic model on the nine risk features until it converges.

    Return one row per term with the fraud odds ratio for an increase of one standard deviation
    in the feature. The ratios are null unless both classes are present.
    """
    terms = ("intercept", *RISK_FEATURES)
    labelled = features.filter_labelled(features.risk_features(landed))
    odds_ratios: Sequence[float | None] = [None] * len(terms)
    scaler = FeatureScaler.fit(labelled, [*RISK_FEATURES, RISK_LABEL])
    if scaler.deviations[RISK_LABEL] > 0:
        model = fit_to_optimum(
            scaler.apply(labelled), RISK_FEATURES, RISK_LABEL, penalty
        )
        odds_ratios = [math.exp(coef) for coef in (model.intercept, *model.weights)]
    schema = "term string, odds_factor double"
    return create_small_df(landed.sparkSession, list(zip(terms, odds_ratios)), schema)


def _fit_best_model(
    run: Run, rows: DataFrame, candidates: Sequence[TreeSettings]
) -> FittedTrees:
    if len(candidates) == 1:
        return fit_trees(rows, candidates[0])
    search_result = search(rows, candidates)
    run.metrics["cross_validated_f1"] = search_result.mean_f1[
        search_result.best.settings
    ]
    run.save_json(
        "search",
        [asdict(params) | {"f1": f1} for params, f1 in search_result.mean_f1.items()],
    )
    return search_result.best


def _part(rows: DataFrame, split: str) -> DataFrame:
    return rows.filter(col("split") == split)


def _checkpoint_holdout_scores(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Checkpoint the test split's labels and scores so scoring is planned and run only once."""
    columns = col(label).alias("label"), col(score).alias("score")
    return storage.checkpoint_reliably(_part(scored, "test").select(*columns))


def _logged_metrics(result: Row) -> dict[str, float]:
    return {
        "precision": result.precision_score,
        "recall": result.recall_score,
        "f1_score": result.f1_score,
        "accuracy": result.accuracy,
    }
