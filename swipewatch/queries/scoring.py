"""Queries that score payments with registered and user-supplied models."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from swipewatch.models import supplied
from swipewatch.models.classifiers import Classifier
from swipewatch.models.registry import ModelRegistry
from swipewatch.operators import features
from swipewatch.operators.predictions import apply_threshold
from swipewatch.plans import chains, preparation, scoring
from swipewatch.plans.chains import Locations
from swipewatch.plans.training import LOGISTIC_MODEL, TREE_MODEL
from swipewatch.queries.common import (
    PRODUCTION_SCORES_SQL,
    RISK_FEATURES_SQL,
    ZERO_FILLED_SQL,
    tree_probability_sql,
)
from swipewatch.queries.preparation import SCALED_FEATURES_SQL
from swipewatch.sources import datasets
from swipewatch.sources.storage import create_unique_folder
from swipewatch.sources.tables import read_table, table_path
from swipewatch.streaming import alerts
from swipewatch.streaming.feeds import Feed, read_dataset_stream

# Default UTC timestamp for scoring runs.
RUN_TIME = datetime(2025, 3, 3, 2)


def _trees(spark: SparkSession, data_dir: str, stage: str = "Production") -> Classifier:
    return ModelRegistry(spark, data_dir).load(TREE_MODEL, stage).model


def score_logistic_run(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Score stored payments with a run's logistic model (default: the latest version)."""
    paths = Locations.below(create_unique_folder(spark, "logistic-scoring"))
    run_id = run_id or ModelRegistry(spark, data_dir).load(LOGISTIC_MODEL).run_id
    payments_df = read_table(spark, data_dir, "card_transactions")
    preparation.prepare_burst_features(payments_df, paths.model_ready)
    return scoring.score_scaled_payments(
        spark, data_dir, run_id, paths.model_ready, paths.predictions
    )


_WEIGHTED_FEATURES_SQL = " + ".join(
    f"scaled_{name} * (SELECT weights[list_position(feature_names, '{name}')] FROM model)"
    for name in features.BURST_FEATURES
)

LOGISTIC_PREDICTIONS_SQL = f"""
    WITH model AS (SELECT * FROM model_versions WHERE model_name = 'burst_logistic'
                   ORDER BY model_version DESC LIMIT 1)
    SELECT transaction_id, user_id, amount, rapid_transaction,
           ((SELECT intercept FROM model) + {_WEIGHTED_FEATURES_SQL} > 0)::DOUBLE AS prediction
    FROM ({SCALED_FEATURES_SQL})"""


def score_production_model(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Score all landed rows with the Production tree model and write the run date's partition.

    Probabilities of 0.98 or higher are classified as fraud. Null features are not imputed, and
    other date partitions are left unchanged.
    """
    paths = Locations.below(create_unique_folder(spark, "scoring"))
    landed_path = table_path(data_dir, "landed_features")
    return scoring.score_landed(
        spark,
        landed_path,
        paths.predictions,
        registry=data_dir,
        tracking=paths.tracking,
        run_time=run_time,
    )


PRODUCTION_PREDICTIONS_SQL = f"""{PRODUCTION_SCORES_SQL}
    SELECT transaction_id, (probability >= 0.98)::INT AS predicted_fraud,
           probability AS fraud_probability, 1740967200 AS inference_timestamp,
           DATE '2025-03-03' AS run_date
    FROM scored"""


def score_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy stored predictions, rescore the latest run date and check the overall fraud ratio."""
    landed_path = table_path(data_dir, "landed_features")
    paths = Locations.below(
        create_unique_folder(spark, "inference-chain"), landed=landed_path
    )
    predictions_df = read_table(spark, data_dir, "stored_predictions")
    datasets.replace_dataset(predictions_df, paths.predictions, ["run_date"])
    run_date = predictions_df.agg(F.max("run_date")).first()[0] or RUN_TIME.date()
    run_time = datetime.combine(run_date, RUN_TIME.time())
    return chains.inference_chain(spark, paths, run_time=run_time, registry=data_dir)


RESCORED_DATES_SQL = f"""{PRODUCTION_SCORES_SQL},
    latest AS (SELECT coalesce(max(run_date), DATE '2025-03-03') FROM stored_predictions),
    folder AS (
        SELECT run_date, predicted_fraud, false AS rescored
        FROM stored_predictions WHERE run_date < (FROM latest)
        UNION ALL
        SELECT (FROM latest), (probability >= 0.98)::INT, true FROM scored)
    SELECT *, (SELECT avg(predicted_fraud) FROM folder) AS overall_ratio,
           (SELECT avg(predicted_fraud) > 0.05 FROM folder) AS alert
    FROM (SELECT run_date, count(*) AS row_count,
                 count(*) FILTER (predicted_fraud = 1) AS fraud_count, rescored
          FROM folder GROUP BY ALL)"""


def score_with_supplied_model(
    spark: SparkSession, data_dir: str, predict: supplied.Predictor | None = None
) -> DataFrame:
    """Score landed rows with any function of the nine features (default: the scorecard)."""
    features_df = features.risk_features(
        spark.read.parquet(table_path(data_dir, "landed_features"))
    )
    probability = supplied.supplied_probability(predict or supplied.scorecard())
    scored_df = features_df.select(
        "transaction_id", probability.alias("fraud_probability")
    )
    return scored_df.withColumn(
        "predicted_fraud", apply_threshold(col("fraud_probability"))
    )


SCORECARD_PREDICTIONS_SQL = f"""
    SELECT transaction_id, 1 / (1 + exp(-z)) AS fraud_probability,
           (fraud_probability >= 0.98)::INT AS predicted_fraud
    FROM (SELECT transaction_id,
                 -7 + 2.8 * (is_high_value + is_foreign_tx + is_rapid_tx + is_new_merchant
                             + is_amount_anomaly)
                 - 0.02 * hour_of_day + 0.03 * day_of_week + 0.05 * ln(1 + abs(avg_amount_user))
                 - 0.04 * ln(1 + abs(std_amount_user)) AS z
          FROM (SELECT transaction_id, {ZERO_FILLED_SQL} FROM ({RISK_FEATURES_SQL})))"""


def score_landed_by_function(
    spark: SparkSession, data_dir: str, predict: supplied.Predictor | None = None
) -> DataFrame:
    """Run the scoring job with a prediction function (default: the scorecard).

    Unlike calling the model directly, this writes the run date's partition and logs the run.
    """
    model = supplied.SuppliedModel.of_function(
        "supplied", predict or supplied.scorecard()
    )
    return _run_scoring_job(spark, data_dir, model)


STORED_SCORECARD_PREDICTIONS_SQL = f"""
    SELECT *, 1740967200 AS inference_timestamp, DATE '2025-03-03' AS run_date
    FROM ({SCORECARD_PREDICTIONS_SQL})"""


def score_landed_by_saved_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Run the scoring job with a saved Spark ML model, retaining the label column in the output.

    If no path is given, first fit a logistic regression pipeline on the labelled rows and save it.
    """
    if model_path is None:
        model_path = f"{create_unique_folder(spark, 'saved-model')}/logistic"
        assembler = VectorAssembler(
            inputCols=list(features.RISK_FEATURES), outputCol="features"
        )
        estimator = LogisticRegression(
            labelCol=features.RISK_LABEL, family="binomial", maxIter=20
        )
        features_df = features.risk_features(
            read_table(spark, data_dir, "landed_features")
        )
        Pipeline(stages=[assembler, estimator]).fit(
            features.filter_labelled(features_df)
        ).save(model_path)
    model = supplied.SuppliedModel.load(spark, model_path)
    return _run_scoring_job(spark, data_dir, model, keep=(features.RISK_LABEL,))


def _run_scoring_job(
    spark: SparkSession,
    data_dir: str,
    model: supplied.SuppliedModel,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    paths = Locations.below(create_unique_folder(spark, "supplied-scoring"))
    options = {
        "tracking": paths.tracking,
        "model": model,
        "run_time": RUN_TIME,
        "keep": keep,
    }
    landed_path = table_path(data_dir, "landed_features")
    return scoring.score_landed(spark, landed_path, paths.predictions, **options)


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Production scores with and without zero imputation for rows with null features.

    Nulls are filled during training but not during scoring, which can change the predicted label.
    """
    landed_df = read_table(spark, data_dir, "landed_features")
    return scoring.compare_null_handling(landed_df, _trees(spark, data_dir))


NULL_HANDLING_SQL = f"""{PRODUCTION_SCORES_SQL},
    gaps AS MATERIALIZED (
        SELECT *, 9 - list_count([{", ".join(features.RISK_FEATURES)}])::INT AS null_features
        FROM scored WHERE null_features > 0),
    filled AS MATERIALIZED (SELECT row_no, {ZERO_FILLED_SQL} FROM gaps)
    SELECT transaction_id, null_features, gaps.probability AS probability_unfilled,
           second.probability AS probability_filled,
           (gaps.probability >= 0.98) <> (second.probability >= 0.98) AS decision_changes
    FROM gaps JOIN ({tree_probability_sql("filled", "Production")}) AS second USING (row_no)"""


def compare_staging_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the predictions of the Staging and Production tree models.

    Use before promoting a model: each cell's label counts show which model is more accurate there.
    """
    landed_df = read_table(spark, data_dir, "landed_features")
    production_model = _trees(spark, data_dir)
    staging_model = _trees(spark, data_dir, "Staging")
    return scoring.compare_models(landed_df, production_model, staging_model)


MODEL_COMPARISON_SQL = f"""{PRODUCTION_SCORES_SQL}
    SELECT (scored.probability >= 0.98)::INT AS production_fraud,
           (staging.probability >= 0.98)::INT AS staging_fraud, count(*) AS row_count,
           count(is_fraudulent) AS labelled_rows, count(*) FILTER (is_fraudulent = 1) AS fraud_rows,
           avg(abs(scored.probability - staging.probability)) AS mean_gap
    FROM scored JOIN ({tree_probability_sql("featured", "Staging")}) staging USING (row_no)
    GROUP BY ALL"""


def stream_model_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of landed rows with the Production tree model, keeping predicted fraud."""
    work_dir = create_unique_folder(spark, "model-alerts")
    landed_path = table_path(data_dir, "landed_features")
    feed = Feed(
        read_dataset_stream(spark, landed_path, spark.read.parquet(landed_path).schema)
    )
    model = _trees(spark, data_dir)
    return alerts.land_predicted_frauds(
        feed, model, f"{work_dir}/alerts", f"{work_dir}/checkpoint"
    )


PREDICTED_FRAUDS_SQL = f"""{PRODUCTION_SCORES_SQL}
    SELECT transaction_id, user_id, event_time, probability AS fraud_probability
    FROM scored WHERE probability >= 0.98"""
