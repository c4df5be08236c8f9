"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

The log-odds are an intercept plus one table lookup per feature and per selected feature pair.
Boosting cycles through the terms, fitting a shallow tree on each term's bins. The trees are summed
into the lookup tables, which keeps the model directly interpretable.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class AdditiveParams:
    """Hyperparameters. ``ridge`` is the L2 penalty, which shrinks leaves with few samples."""

    cycles: int = 60
    pair_cycles: int = 30
    pairs: int = 8
    bins: int = 256
    pair_bins: int = 16
    depth: int = 2
    learning_rate: float = 0.08
    ridge: float = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of a single feature or a feature pair."""

    columns: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, columns: tuple[int, ...], edges: list[np.ndarray]) -> Term:
        """Create a zero-initialised term, given the bin edges of all features."""
        term_edges = tuple(edges[column] for column in columns)
        return cls(
            columns,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, features: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            edges.searchsorted(features[:, column])
            for column, edges in zip(self.columns, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model: an intercept and one lookup table per term."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of the feature matrix."""
        log_odds = np.full(len(features), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(features))
        return _sigmoid(log_odds)


def fit_additive(
    features: np.ndarray, labels: np.ndarray, params: AdditiveParams = AdditiveParams()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    If either class is missing, the model predicts the smoothed positive rate (0.5 for empty input).
    """
    num_positives = int(labels.sum())
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    columns = range(features.shape[1])

    main_edges = [_bin_edges(values, params.bins) for values in features.T]
    main_terms = [Term.blank((column,), main_edges) for column in columns]
    log_odds = _boost(main_terms, features, labels, log_odds, params.cycles, params)

    def estimate_gain(term: Term) -> float:
        gradient, hessian = _build_histograms(
            term, term.cells(features), labels, log_odds
        )
        return (
            gradient * _fit_tree(gradient, hessian, params.depth, params.ridge)
        ).sum()

    pair_edges = [_bin_edges(values, params.pair_bins) for values in features.T]
    candidates = [Term.blank(pair, pair_edges) for pair in combinations(columns, 2)]
    pair_terms = sorted(candidates, key=estimate_gain, reverse=True)[: params.pairs]
    _boost(pair_terms, features, labels, log_odds, params.pair_cycles, params)
    return AdditiveModel(intercept, (*main_terms, *pair_terms))


def _boost(
    terms: list[Term],
    features: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    params: AdditiveParams,
) -> np.ndarray:
    """Run cyclic boosting, updating the tables in place, and return the new log-odds."""
    term_cells = [(term, term.cells(features)) for term in terms]
    for _ in range(cycles):
        for term, cells in term_cells:
            gradient, hessian = _build_histograms(term, cells, labels, log_odds)
            step = params.learning_rate * _fit_tree(
                gradient, hessian, params.depth, params.ridge
            )
            term.table[...] += step
            log_odds = log_odds + step.take(cells)
    return log_odds


def _build_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the log-likelihood's gradient and negated Hessian for each cell of the table."""
    probs = _sigmoid(log_odds)
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probs, probs * (1 - probs))
    ]


def _fit_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int, ridge: float
) -> np.ndarray:
    """Fit a greedy tree on the histograms and return the Newton step of each cell's leaf."""
    grad_sum, hess_sum = gradient.sum(), hessian.sum()
    best_gain = grad_sum**2 / (hess_sum + ridge)
    best_split = None
    for axis, size in enumerate(gradient.shape if depth else ()):
        left_grad, left_hess = (
            np.moveaxis(histogram, axis, 0).reshape(size, -1).sum(axis=1).cumsum()[:-1]
            for histogram in (gradient, hessian)
        )
        gains = left_grad**2 / (left_hess + ridge)
        gains += (grad_sum - left_grad) ** 2 / (hess_sum - left_hess + ridge)
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(gradient.shape, grad_sum / (hess_sum + ridge))
    children = zip(np.split(gradient, *best_split), np.split(hessian, *best_split))
    return np.concatenate(
        [_fit_tree(*child, depth - 1, ridge) for child in children], best_split[1]
    )


def _bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute roughly equal-frequency bin edges at midpoints between observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    bin_indices = (counts.cumsum() - counts / 2) * max_bins // len(values)
    return midpoints[np.diff(bin_indices) > 0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
