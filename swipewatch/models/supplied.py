"""Score rows with externally trained, black-box models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, classification
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from swipewatch.operators.features import RISK_FEATURES, risk_features

_PROBABILITY_COL = "fraud_probability"

# Maps a matrix with one row per payment and one column per feature to one probability per row.
Predictor = Callable[[np.ndarray], np.ndarray]


def supplied_probability(
    predict: Predictor, features: Sequence[str] = RISK_FEATURES
) -> Column:
    """Return a probability column from a UDF that calls ``predict`` once per Arrow batch."""

    @arrow_udf("double")
    def probability(*columns: pa.Array) -> pa.Array:
        matrix = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        return pa.array(np.asarray(predict(matrix), dtype=float).reshape(len(matrix)))

    return probability(*[col(name).cast("double") for name in features])


@dataclass(frozen=True)
class SuppliedModel:
    """An external model that adds ``fraud_probability`` to ingested rows.

    ``name`` identifies it in the run log. Both callables and Spark ML models receive the nine risk
    features with nulls filled with 0, as in training.
    """

    name: str
    score: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_function(cls, name: str, predict: Predictor) -> SuppliedModel:
        """Wrap a function from any library that maps a feature matrix to probabilities."""
        probability = supplied_probability(predict)
        return cls(
            name, lambda df: risk_features(df).withColumn(_PROBABILITY_COL, probability)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SuppliedModel:
        """Load a saved Spark ML pipeline or classifier from ``path``. Scoring runs in the JVM.

        A pipeline receives the features as columns; a standalone classifier receives one vector in
        ``RISK_FEATURES`` order.
        """
        class_name = (
            spark.read.json(f"{path}/metadata").first()["class"].rpartition(".")[2]
        )
        model_class = {"PipelineModel": PipelineModel, **vars(classification)}.get(
            class_name
        )
        model = model_class and model_class.load(path)
        stages = model.stages if model_class is PipelineModel else [model]
        if not isinstance(stages[-1], classification.ProbabilisticClassificationModel):
            raise ValueError(f"The {class_name} in {path} gives no probabilities")
        if len(stages) == 1:
            vector_col = stages[0].getFeaturesCol()
            stages = [
                VectorAssembler(inputCols=list(RISK_FEATURES), outputCol=vector_col),
                *stages,
            ]

        def score(df: DataFrame) -> DataFrame:
            probability = vector_to_array(col(stages[-1].getProbabilityCol()))[1]
            scored_df = PipelineModel(stages).transform(risk_features(df))
            return scored_df.withColumn(_PROBABILITY_COL, probability)

        return cls(path, score)


def scorecard() -> Predictor:
    """Return a hand-tuned predictor on the nine risk features, for use until a model is trained."""

    # Nested functions are pickled by value, so the executors do not need to import this package.
    def predict(matrix: np.ndarray) -> np.ndarray:
        num_flags, (hour, weekday, mean, deviation) = (
            matrix[:, :5].sum(axis=1),
            matrix[:, 5:].T,
        )
        spend_term = 0.05 * np.log1p(np.abs(mean)) - 0.04 * np.log1p(np.abs(deviation))
        return 1 / (
            1
            + np.exp(
                -(-7 + 2.8 * num_flags - 0.02 * hour + 0.03 * weekday + spend_term)
            )
        )

    return predict
