"""Fit logistic regression models on scaled features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from swipewatch.models.classifiers import LogisticModel
from swipewatch.operators.scaling import scaled_name

# Newton's method converges quadratically, so the remaining error is about this value squared.
NEWTON_TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 20


def fit_logistic(
    scaled_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    iterations: int = 10,
    penalty: float = 0.0,
) -> LogisticModel:
    """Minimise the mean logistic loss plus ``penalty`` times the sum of the squared weights."""
    assembler = VectorAssembler(
        inputCols=list(map(scaled_name, features)), outputCol="features"
    )
    model = LogisticRegression(
        labelCol=label_col,
        family="binomial",
        maxIter=iterations,
        regParam=2 * penalty,
        standardization=False,
    ).fit(assembler.transform(scaled_df).select("features", label_col))
    return LogisticModel(
        tuple(features), model.intercept, tuple(map(float, model.coefficients))
    )


def fit_to_optimum(
    scaled_df: DataFrame, features: Sequence[str], label_col: str, penalty: float
) -> LogisticModel:
    """Fit the :func:`fit_logistic` objective to full precision.

    Requires a positive penalty and both classes. Spark ML stops when the loss stops decreasing,
    which leaves the weights accurate to only half their digits. Two or three Newton steps, each
    one aggregation, refine the rest.
    """
    model = fit_logistic(
        scaled_df, features, label_col, iterations=100, penalty=penalty
    )
    for _ in range(MAX_NEWTON_STEPS):
        step = _newton_step(scaled_df, model, label_col, penalty)
        intercept, *weights = (
            np.array([model.intercept, *model.weights]) + step
        ).tolist()
        model = LogisticModel(model.features, intercept, tuple(weights))
        if np.abs(step).max() < NEWTON_TOLERANCE:
            return model
    raise RuntimeError(
        f"The logistic fit did not converge in {MAX_NEWTON_STEPS} Newton steps"
    )


def _newton_step(
    scaled_df: DataFrame, model: LogisticModel, label_col: str, penalty: float
) -> np.ndarray:
    terms = ["1", *map(scaled_name, model.features)]
    rows, columns = np.triu_indices(len(terms))
    grad_exprs = [f"avg((_p - {label_col}) * {term})" for term in terms]
    hess_exprs = [
        f"avg(_p * (1 - _p) * {terms[i]} * {terms[j]})" for i, j in zip(rows, columns)
    ]
    means = (
        scaled_df.withColumn("_p", model.probability())
        .selectExpr(*grad_exprs, *hess_exprs)
        .first()
    )

    ridge = np.diag([0.0, *[2 * penalty] * len(model.weights)])
    gradient = ridge @ [model.intercept, *model.weights] + means[: len(terms)]
    hessian = np.empty_like(ridge)
    hessian[rows, columns] = hessian[columns, rows] = means[len(terms) :]
    return -np.linalg.solve(hessian + ridge, gradient)
