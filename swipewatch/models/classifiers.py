"""Logistic and tree classifiers: small immutable models that score rows as column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, col, expr, lit

from swipewatch.functions.arithmetic import sum_columns, sigmoid
from swipewatch.operators.scaling import scaled_name


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression on scaled features, with weights in the order of ``features``."""

    features: tuple[str, ...]
    intercept: float
    weights: tuple[float, ...]

    def log_odds(self) -> Column:
        """Return the log odds of label 1, using the columns added by a ``FeatureScaler``."""
        pairs = zip(self.features, self.weights, strict=True)
        return self.intercept + sum_columns(
            weight * col(scaled_name(name)) for name, weight in pairs
        )

    def probability(self) -> Column:
        """Return the probability of label 1."""
        return sigmoid(self.log_odds())


class Split(NamedTuple):
    """An internal tree node. Rows with a feature value under ``below`` go left; leaves are floats."""

    feature: str
    below: float
    null_left: bool
    left: Tree
    right: Tree


Tree = Split | float


@dataclass(frozen=True)
class TreeEnsemble:
    """Gradient-boosted trees. The log odds are the intercept plus each tree's leaf value."""

    features: tuple[str, ...]
    intercept: float
    trees: tuple[Tree, ...]

    def probability(self) -> Column:
        """Return the probability of label 1, computed in the JVM with no join or Python worker."""
        log_odds_sql = _sum_sql(
            [_double_sql(self.intercept), *map(_tree_sql, self.trees)]
        )
        # Whole-stage codegen would put all trees in one method, too large for the JVM to compile.
        # Adding 0 through a higher-order function disables it, so each tree gets its own method.
        zero = aggregate(array(col(self.features[0])), lit(0.0), lambda acc, _: acc)
        return sigmoid(expr(log_odds_sql) + zero)


Classifier = LogisticModel | TreeEnsemble


def _tree_sql(node: Tree) -> str:
    """Render a tree as a SQL string, which takes one JVM call instead of several per node."""
    if not isinstance(node, Split):
        return _double_sql(node)
    feature = "`" + node.feature.replace("`", "``") + "`"
    threshold = _double_sql(node.below)
    left = _tree_sql(node.left)
    right = _tree_sql(node.right)
    # A null comparison takes the else branch.
    if node.null_left:
        return f"if({feature} >= {threshold}, {right}, {left})"
    return f"if({feature} < {threshold}, {left}, {right})"


def _sum_sql(terms: Sequence[str]) -> str:
    """Build a balanced SQL sum to keep the expression tree shallow for large ensembles."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_sum_sql(terms[:middle])} + {_sum_sql(terms[middle:])})"


def _double_sql(value: float) -> str:
    return f"{float(value)!r}D"
