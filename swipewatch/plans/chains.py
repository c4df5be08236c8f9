"""Pipeline entry points that run jobs in sequence. A stage that fails twice aborts its pipeline."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, fields
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from swipewatch.models.boosting import TreeSettings
from swipewatch.models.run_log import RunLog, utc_now
from swipewatch.models.supplied import SuppliedModel
from swipewatch.operators.currency import DollarRates
from swipewatch.operators.evaluation import CONFUSION_COLUMNS, SERVING_THRESHOLD
from swipewatch.operators.predictions import ALERT_RATIO, fraud_ratio
from swipewatch.plans import monitoring, preparation, scoring, training
from swipewatch.plans.training import LOGISTIC_MODEL, TREE_MODEL
from swipewatch.sources import datasets, tables
from swipewatch.streaming import landing
from swipewatch.streaming.feeds import Feed

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class Locations:
    """Storage paths used to pass data between pipeline stages."""

    landed: str
    checkpoint: str
    model_ready: str
    predictions: str
    tracking: str

    def __post_init__(self) -> None:
        # Stages overwrite their output path, so nested paths could delete another stage's data.
        folders = {name: path.rstrip("/") + "/" for name, path in asdict(self).items()}
        for inner, outer in itertools.permutations(folders, 2):
            if folders[inner].startswith(folders[outer]):
                raise ValueError(f"The location of {inner} lies within that of {outer}")

    @classmethod
    def below(cls, root: str, **overrides: str) -> Locations:
        """Build each path as a subdirectory of ``root``, unless it is set in ``overrides``."""
        return cls(
            **{field.name: f"{root}/{field.name}" for field in fields(cls)} | overrides
        )


def run_stage(name: str, stage: Callable[[], Result]) -> Result:
    """Run a stage, retrying once on failure. Every stage is safe to rerun."""
    log.info("Stage %s", name)
    try:
        return stage()
    except Exception:
        log.exception("Stage %s failed and is tried once more", name)
        return stage()


def training_chain(
    spark: SparkSession,
    paths: Locations,
    model_name: str = TREE_MODEL,
    candidates: Sequence[TreeSettings] = (TreeSettings(),),
    stage: str = "None",
) -> DataFrame:
    """Prepare the landed rows, train a model and record a notification. Returns a one-row report."""
    prepared, training_result = _prepare_and_train(
        spark, paths, model_name, candidates, stage
    )
    params = training_result.run.params
    metrics = training_result.run.metrics
    body = f"{model_name} version {training_result.version.version} has an F1 of {metrics['f1_score']:.3f}."
    run_stage(
        "notify",
        lambda: RunLog(spark, paths.tracking).record_notice("Training finished", body),
    )

    report = [
        ("prepared_rows bigint", prepared.count()),
        ("train_rows bigint", params["train_rows"]),
        ("test_rows bigint", sum(metrics[name] for name in CONFUSION_COLUMNS)),
        ("test_positives bigint", metrics["tp"] + metrics["fn"]),
        *[
            (f"{name} double", params[name])
            for name in ("positive_weight", "best_threshold")
        ],
        *[(f"{name} bigint", metrics[name]) for name in CONFUSION_COLUMNS],
        *[(f"{name} double", metrics[name]) for name in ("f1_score", "roc_auc")],
    ]
    columns, values = zip(*report)
    return tables.create_small_df(spark, [values], ", ".join(columns))


def inference_chain(
    spark: SparkSession,
    paths: Locations,
    model: str | SuppliedModel = TREE_MODEL,
    stage: str = "Production",
    run_time: datetime | None = None,
    threshold: float | str = SERVING_THRESHOLD,
    alert_ratio: float = ALERT_RATIO,
    registry: str | None = None,
) -> DataFrame:
    """Score the landed rows, store them under the run date, then monitor all stored predictions.

    A model given by name is loaded from ``registry``, which defaults to the tracking directory.
    Returns one row per stored run date, with the overall fraud ratio and alert flag.
    """
    run_time = run_time or utc_now()
    _, status = _score_and_monitor(
        spark,
        paths,
        alert_ratio,
        registry=registry,
        model=model,
        stage=stage,
        run_time=run_time,
        threshold=threshold,
    )
    return fraud_ratio(_read_predictions(spark, paths), ["run_date"]).select(
        "run_date",
        "row_count",
        "fraud_count",
        (col("run_date") == run_time.date()).alias("rescored"),
        lit(status.fraud_ratio).alias("overall_ratio"),
        lit(status.alert).alias("alert"),
    )


def full_chain(
    feed: Feed,
    rates: DollarRates,
    paths: Locations,
    model_name: str = TREE_MODEL,
    candidates: Sequence[TreeSettings] = (TreeSettings(),),
    alert_ratio: float = ALERT_RATIO,
) -> DataFrame:
    """Ingest a message backlog, prepare features, train a Production model, score and monitor.

    Returns each message's label and prediction, with the overall alert flag.
    """
    spark = feed.stream.sparkSession
    run_stage(
        "land",
        lambda: landing.land_with_risk(feed, rates, paths.landed, paths.checkpoint),
    )
    _prepare_and_train(spark, paths, model_name, candidates, "Production")
    scored, status = _score_and_monitor(
        spark,
        paths,
        alert_ratio,
        model=model_name,
        keep=("message_id", "is_fraudulent"),
    )
    return scored.select(
        "message_id",
        "transaction_id",
        "is_fraudulent",
        "fraud_probability",
        "predicted_fraud",
        lit(status.alert).alias("alert"),
    )


def burst_chain(
    feed: Feed, paths: Locations, model_name: str = LOGISTIC_MODEL
) -> DataFrame:
    """Ingest legacy-schema messages, prepare features, train the logistic model and score with it.

    Returns the stored predictions.
    """
    spark = feed.stream.sparkSession
    payments = run_stage(
        "land",
        lambda: landing.land_legacy_payments(feed, paths.landed, paths.checkpoint),
    )
    run_stage(
        "prepare",
        lambda: preparation.prepare_burst_features(payments, paths.model_ready),
    )
    training_result = run_stage(
        "train",
        lambda: training.train_logistic(
            spark, paths.model_ready, paths.tracking, model_name
        ),
    )

    def score() -> DataFrame:
        return scoring.score_scaled_payments(
            spark,
            paths.tracking,
            training_result.run.run_id,
            paths.model_ready,
            paths.predictions,
        )

    return run_stage("score", score)


def _prepare_and_train(
    spark: SparkSession,
    paths: Locations,
    model_name: str,
    candidates: Sequence[TreeSettings],
    stage: str,
) -> tuple[DataFrame, training.Training]:
    def prepare() -> DataFrame:
        return preparation.prepare_risk_features(spark, paths.landed, paths.model_ready)

    def train() -> training.Training:
        return training.train_trees(
            spark, paths.model_ready, paths.tracking, model_name, candidates, stage
        )

    return run_stage("prepare", prepare), run_stage("train", train)


def _score_and_monitor(
    spark: SparkSession, paths: Locations, alert_ratio: float, **scoring_options
) -> tuple[DataFrame, Row]:
    def score() -> DataFrame:
        return scoring.score_landed(
            spark,
            paths.landed,
            paths.predictions,
            tracking=paths.tracking,
            **scoring_options,
        )

    def monitor() -> Row:
        return monitoring.monitor(
            _read_predictions(spark, paths), paths.tracking, alert_ratio
        ).first()

    return run_stage("score", score), run_stage("monitor", monitor)


def _read_predictions(spark: SparkSession, paths: Locations) -> DataFrame:
    return datasets.read_dataset(
        spark, paths.predictions, tables.SCHEMAS["stored_predictions"]
    )
