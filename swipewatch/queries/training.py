"""Queries for model training, model validation and experiment run reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from swipewatch.models.registry import ModelRegistry
from swipewatch.models.search import sample_tree_params
from swipewatch.operators import runs
from swipewatch.plans import chains, preparation, scoring, training, validation
from swipewatch.plans.chains import Locations
from swipewatch.queries.common import backlog, create_daily_feed, read_fx_rates
from swipewatch.sources.storage import create_unique_folder
from swipewatch.sources.tables import read_table, table_path


def _read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_features")


def train_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare burst features and train the logistic model; return each row's split and score.

    The model is trained to detect rapid payments on a random 80% split. Metrics from the 20%
    holdout are logged to the run, and the model is registered under the run ID.
    """
    paths = Locations.below(create_unique_folder(spark, "logistic"))
    payments = read_table(spark, data_dir, "card_transactions")
    preparation.prepare_burst_features(payments, paths.model_ready)
    return training.train_logistic(
        spark, paths.model_ready, paths.tracking
    ).scored.select(
        "transaction_id", "rapid_transaction", "split", "probability", "prediction"
    )


def train_boosted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune boosted trees by random search; return each labelled row's split and score.

    The 20 hyperparameter candidates are ranked by mean F1 in stratified 3-fold cross-validation on
    80% of the rows. The 20% holdout is used to select the decision threshold and compute metrics,
    and the best model is registered.
    """
    source_path = table_path(data_dir, "landed_features")
    tracking_dir = create_unique_folder(spark, "search")
    trained = training.train_trees(
        spark, source_path, tracking_dir, candidates=sample_tree_params()
    )
    return trained.scored.select(
        "transaction_id",
        "is_fraudulent",
        "split",
        "fraud_probability",
        "best_threshold",
        "predicted_fraud",
    )


def prepare_train_notify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training pipeline on the landed rows and return a one-row summary.

    The pipeline writes the model-ready rows, trains and registers boosted trees, and records a
    notification once all of those steps have succeeded.
    """
    landed_path = table_path(data_dir, "landed_features")
    paths = Locations.below(
        create_unique_folder(spark, "training-chain"), landed=landed_path
    )
    return chains.training_chain(spark, paths)


def ingest_to_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from stored messages to alerting; return each message's prediction.

    The stages are landing, preparation, training, scoring and monitoring. The pipeline aborts if a
    stage fails twice.
    """
    folder = create_unique_folder(spark, "full-chain")
    feed = create_daily_feed(spark, data_dir, "tx_messages", folder)
    return chains.full_chain(
        feed, read_fx_rates(spark, data_dir), Locations.below(folder)
    )


def legacy_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the logistic model pipeline from legacy messages to predictions."""
    paths = Locations.below(create_unique_folder(spark, "burst-chain"))
    return chains.burst_chain(backlog(spark, data_dir, "legacy_messages"), paths)


def score_at_trained_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and promote a tree model, then score the landed rows at its tuned threshold."""
    landed_path = table_path(data_dir, "landed_features")
    paths = Locations.below(create_unique_folder(spark, "promotion"))
    trained = training.train_trees(spark, landed_path, paths.tracking)
    ModelRegistry(spark, paths.tracking).promote(trained.version.name, "Production")
    predictions = scoring.score_landed(
        spark,
        landed_path,
        paths.predictions,
        registry=paths.tracking,
        tracking=paths.tracking,
        threshold=scoring.TRAINED_THRESHOLD,
        keep=["is_fraudulent"],
    )
    threshold = lit(trained.run.params["best_threshold"]).alias("threshold")
    return predictions.select(
        "transaction_id",
        "is_fraudulent",
        "fraud_probability",
        threshold,
        "predicted_fraud",
    )


def train_past_score_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a tree model by training on earlier weeks and scoring the latest landed week.

    Unlike a random split, a time-based split reflects the order in which a deployed model sees
    data.
    """
    return validation.backtest(_read_landed(spark, data_dir)).select(
        "transaction_id",
        "event_date",
        "is_fraudulent",
        "fraud_probability",
        "predicted_fraud",
    )


def cross_validated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold tree model score for every labelled row.

    Uses three stratified folds. Each row includes its fold's F1 at a threshold of 0.5.
    """
    return validation.score_out_of_fold(_read_landed(spark, data_dir)).select(
        "transaction_id", "is_fraudulent", "fold", "fraud_probability", "fold_f1"
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importances of the nine features in a tree model fitted to all labelled rows."""
    return validation.compute_feature_importances(
        _read_landed(spark, data_dir), create_unique_folder(spark, "importances")
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every landed row before and after saving and reloading the model via the registry."""
    scored = validation.check_registry_round_trip(
        _read_landed(spark, data_dir), create_unique_folder(spark, "registry")
    )
    return scored.select(
        "transaction_id",
        "is_fraudulent",
        "loaded_version",
        "probability_before",
        "probability_after",
    )


def logistic_fit_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a converged logistic fraud model's odds ratios as a baseline for the tree model."""
    return training.compute_odds_ratios(_read_landed(spark, data_dir))


def list_experiment_runs(
    spark: SparkSession, data_dir: str, experiment: str | None = None
) -> DataFrame:
    """Rank active runs newest first per experiment, optionally filtered to ``experiment``."""
    return runs.rank_runs_by_recency(
        read_table(spark, data_dir, "tracking_runs"), experiment
    )


NUMBERED_RUNS_SQL = """
    SELECT run_id, experiment, status, start_time,
           row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id)
               AS run_position,
           count(*) OVER (PARTITION BY experiment) AS experiment_runs
    FROM tracking_runs WHERE lifecycle = 'active'"""


def run_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active run's model type and final metrics, with finished runs ranked by F1."""
    entries = read_table(spark, data_dir, "run_entries")
    return runs.get_final_metrics(read_table(spark, data_dir, "tracking_runs"), entries)


FINAL_METRICS_SQL = """
    WITH latest AS (
        SELECT * FROM run_entries
        WHERE if(kind = 'param', text_value IS NOT NULL, number_value IS NOT NULL)
        QUALIFY row_number() OVER (
            PARTITION BY run_id, kind, entry_key
            ORDER BY logged_at DESC, if(kind = 'param', text_value, '') DESC,
                     number_value DESC) = 1),
    logged AS (
        SELECT run_id,
            max(text_value) FILTER (kind = 'param' AND entry_key = 'model_type') AS model_type,
            max(metric) FILTER (entry_key = 'precision') AS precision_score,
            max(metric) FILTER (entry_key = 'recall') AS recall_score,
            max(metric) FILTER (entry_key = 'f1_score') AS f1_score,
            max(metric) FILTER (entry_key = 'roc_auc') AS roc_auc
        FROM (SELECT *, if(kind = 'metric', number_value, NULL) AS metric FROM latest)
        GROUP BY run_id)
    SELECT run_id, experiment, status, logged.* EXCLUDE (run_id),
           CASE WHEN status = 'FINISHED' AND f1_score IS NOT NULL THEN
               rank() OVER (PARTITION BY experiment, status ORDER BY f1_score DESC NULLS LAST)
           END AS f1_rank
    FROM tracking_runs LEFT JOIN logged USING (run_id) WHERE lifecycle = 'active'"""
