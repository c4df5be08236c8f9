"""Jobs that validate boosted-tree models before deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, when

from swipewatch.models import boosting
from swipewatch.models.boosting import Fit, TreeSettings
from swipewatch.models.registry import ModelRegistry
from swipewatch.models.run_log import RunLog
from swipewatch.operators import evaluation, features, splits
from swipewatch.operators.features import RISK_FEATURES, RISK_LABEL
from swipewatch.operators.predictions import apply_threshold
from swipewatch.plans.training import TREE_MODEL, register_tree_model
from swipewatch.sources.tables import create_small_df

EXPERIMENT = "card_risk_trials"


def backtest(
    landed: DataFrame, days: int = 7, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Score the last ``days`` days of data with a model trained only on earlier rows."""
    features_df = features.risk_features(landed)
    event_date = col("event_date")
    cutoff_date = lit(
        splits.get_lookback_start_date(features_df, event_date, days)
    ).cast("date")
    train_df = features.filter_labelled(features_df.filter(event_date < cutoff_date))
    model = boosting.fit_trees(train_df, settings).ensemble
    scored = features_df.filter(event_date >= cutoff_date).withColumn(
        "fraud_probability", model.probability()
    )
    return scored.withColumn(
        "predicted_fraud", apply_threshold(col("fraud_probability"))
    )


def score_out_of_fold(
    landed: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Score each labelled row with a model trained on the other folds, and add its fold's F1."""
    features_df = features.risk_features(landed).select(
        "transaction_id", *RISK_FEATURES, RISK_LABEL
    )
    folds_df = splits.with_stratified_folds(features_df)
    models = boosting.fit_per_fold(folds_df, settings)
    fold_probabilities = [
        when(col("fold") == fold, fitted.ensemble.probability())
        for fold, fitted in enumerate(models)
    ]
    scored = folds_df.withColumn("fraud_probability", coalesce(*fold_probabilities))

    predicted = col("fraud_probability") > evaluation.NEUTRAL_THRESHOLD
    confusion_df = scored.groupBy("fold").agg(
        *evaluation.confusion_counts(col(RISK_LABEL), predicted)
    )
    f1_by_fold = dict(
        confusion_df.select(
            "fold", evaluation.confusion_metrics()["f1_score"]
        ).collect()
    )
    f1_array = lit([f1_by_fold.get(fold, 0.0) for fold in range(splits.FOLDS)])
    return scored.withColumn("fold_f1", get(f1_array, "fold"))


def compute_feature_importances(
    landed: DataFrame, tracking: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train a model on all labelled rows, register it and return its feature importances."""
    spark = landed.sparkSession
    with RunLog(spark, tracking).start_run(EXPERIMENT, "feature_importances") as run:
        fitted = boosting.fit_trees(
            features.filter_labelled(features.risk_features(landed)), settings
        )
        register_tree_model(run, ModelRegistry(spark, tracking), TREE_MODEL, fitted)
    rows = [(index, *item) for index, item in enumerate(fitted.importances.items())]
    return create_small_df(
        spark, rows, "feature_index int, feature string, importance double"
    )


def check_registry_round_trip(
    landed: DataFrame, tracking: str, depths: tuple[int, ...] = (3, 4)
) -> DataFrame:
    """Register one model per depth; score all rows with the last one before and after reloading."""
    spark = landed.sparkSession
    features_df = features.risk_features(landed)
    fit_specs = [Fit(TreeSettings(depth=depth)) for depth in depths]
    models = boosting.fit_multiple(features.filter_labelled(features_df), fit_specs)
    registry = ModelRegistry(spark, tracking)
    for fitted in models:
        with RunLog(spark, tracking).start_run(
            EXPERIMENT, f"depth_{fitted.settings.depth}"
        ) as run:
            register_tree_model(run, registry, TREE_MODEL, fitted)
    loaded = registry.load(TREE_MODEL)
    return features_df.withColumns(
        {
            "loaded_version": lit(loaded.version),
            "probability_before": models[-1].ensemble.probability(),
            "probability_after": loaded.model.probability(),
        }
    )
