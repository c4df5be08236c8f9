"""Train multiple class-weighted gradient-boosted tree models in shared passes over the data.

The trees take Newton steps on the logistic loss, as in Chen and Guestrin (KDD 2016). Each pass is
one distributed histogram aggregation that adds a level to every partial tree. Each model starts a
new tree in every pass, so tree construction is pipelined: a tree's upper splits use slightly stale
gradients, while its final splits and leaves are computed after all earlier trees are complete. As a
result, 300 trees of depth 5 take 304 passes, whether for one model or for the 80 in a
hyperparameter search. Spark ML would run 1,500 jobs per model.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import accumulate, pairwise
from operator import methodcaller
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count, lit

from swipewatch.models.bins import MAX_BINS, FeatureBins
from swipewatch.models.classifiers import Tree, TreeEnsemble
from swipewatch.models.row_blocks import RowBlocks, PartialTree, bin_rows
from swipewatch.operators.features import RISK_FEATURES, RISK_LABEL
from swipewatch.operators.splits import FOLDS, SEED, ClassCounts, with_row_seeds
from swipewatch.sources.storage import checkpoint_reliably

# Load per task, in cells times fits: the minimum that justifies a core, and the target maximum.
MIN_TASK_LOAD = 100_000
MOST_TASK_LOAD = 20_000_000

# A row uses about as much memory as a cell does for this many fits.
_ROW_LOAD = 3

# The L2 penalty on leaf values, and the gain below which a split is only rounding error.
_RIDGE = 1.0
_MIN_SPLIT_GAIN = 1e-6


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. Rows and features are subsampled separately for each tree.

    Let G and H be the summed gradient and Hessian of a node's weighted loss. A split must increase
    the sum of ``G ** 2 / (H + 1)`` by more than ``min_gain``, and each child must have an H of at
    least ``min_child_weight``.
    """

    trees: int = 20
    depth: int = 4
    learning_rate: float = 0.4
    row_share: float = 1.0
    feature_share: float = 1.0
    min_gain: float = 0.0
    min_child_weight: float = 1.0


class Fit(NamedTuple):
    """The hyperparameters for one model, and an optional fold to exclude from training."""

    settings: TreeSettings
    held_out: int | None = None


@dataclass(frozen=True)
class FittedTrees:
    """A fitted ensemble with its hyperparameters, class counts and normalised gain importances.

    ``held_out_f1`` uses a threshold of 0.5, and is 0 if there are no held-out positives.
    """

    ensemble: TreeEnsemble
    settings: TreeSettings
    classes: ClassCounts
    importances: dict[str, float]
    held_out_f1: float


def fit_trees(rows: DataFrame, settings: TreeSettings = TreeSettings()) -> FittedTrees:
    """Fit gradient-boosted trees with balanced class weights."""
    return fit_multiple(rows, [Fit(settings)])[0]


def fit_per_fold(rows: DataFrame, settings: TreeSettings) -> list[FittedTrees]:
    """Fit one model per held-out fold, even if its training folds contain no positives."""
    return fit_multiple(rows, [Fit(settings, fold) for fold in range(FOLDS)])


def fit_multiple(
    rows: DataFrame, specs: Sequence[Fit], max_bins: int = MAX_BINS
) -> list[FittedTrees]:
    """Fit multiple models on labelled rows with non-null features and an optional ``fold`` column.

    Each model is independent of the other models and of row order and partitioning. Raises
    ``ValueError`` if there are no positive rows.
    """
    fold = col("fold") if "fold" in rows.columns else lit(0)
    rows = checkpoint_reliably(
        with_row_seeds(rows.select(*RISK_FEATURES, RISK_LABEL, fold.alias("fold")))
    )
    fold_counts = rows.groupBy("fold", RISK_LABEL).count().collect()

    def count_classes(held_out: int | None) -> ClassCounts:
        train_counts = [
            (label, n) for fold_id, label, n in fold_counts if fold_id != held_out
        ]
        return ClassCounts(
            *(sum(n for label, n in train_counts if label == y) for y in (0, 1))
        )

    count_classes(None).require_positives()
    bins = FeatureBins.fit(rows, max_bins)
    boosters = [
        _Booster(i, fit, count_classes(fit.held_out), bins)
        for i, fit in enumerate(specs)
    ]
    binned_df = bin_rows(rows, bins)

    with closing(
        RowBlocks(binned_df, bins, len(specs), _task_count(binned_df, len(specs)))
    ) as blocks:
        while trees := [tree for booster in boosters for tree in booster.next_trees()]:
            histograms = blocks.total(methodcaller("histograms", trees))
            splits = _find_best_splits(
                histograms, trees, [specs[tree.fit].settings for tree in trees], bins
            )
            results = [
                boosters[tree.fit].grow(tree, level)
                for tree, level in zip(trees, splits)
            ]
            if finished := list(filter(None, results)):
                blocks.boost(finished)
        confusion_matrices = blocks.total(
            methodcaller("confusion", [fit.held_out for fit in specs])
        )
    return [
        booster.result(matrix) for booster, matrix in zip(boosters, confusion_matrices)
    ]


def _task_count(binned_df: DataFrame, num_fits: int) -> int:
    """Return the number of tasks per pass, rounded up to full waves if it exceeds the core count.

    Full waves avoid idle cores.
    """
    num_rows, num_cells = binned_df.agg(
        count("*"), approx_count_distinct("cell")
    ).first()
    load = num_cells * num_fits + num_rows * _ROW_LOAD
    num_cores = binned_df.sparkSession.sparkContext.defaultParallelism
    min_tasks = math.ceil(load / MOST_TASK_LOAD)
    if min_tasks > num_cores:
        return math.ceil(min_tasks / num_cores) * num_cores
    return max(2, min_tasks, min(num_cores, load // MIN_TASK_LOAD))


class _NodeSplits(NamedTuple):
    """Per-node splits: the last slot that goes left, the gain, and each child's Newton step.

    A node with no valid split has a gain of 0 and a cut past the last slot.
    """

    cuts: np.ndarray
    gains: np.ndarray
    steps: np.ndarray


def _find_best_splits(
    histograms: np.ndarray,
    trees: Sequence[PartialTree],
    settings: Sequence[TreeSettings],
    bins: FeatureBins,
) -> list[_NodeSplits]:
    """Return the best split for each open node of each tree."""
    node_counts = [tree.open_nodes for tree in trees]
    num_slots = len(bins.slot_features)
    limits = [
        (len(t.features), s.min_gain, s.min_child_weight)
        for t, s in zip(trees, settings)
    ]
    num_sampled_features, min_gain, min_child_weight = np.repeat(
        limits, node_counts, axis=0
    ).T

    by_feature = np.split(histograms, bins.first_slots[1:], axis=2)
    left = np.concatenate(
        [histogram.cumsum(axis=2) for histogram in by_feature], axis=2
    )
    parent = histograms.sum(axis=2) / num_sampled_features
    right = parent[..., None] - left
    gains = (
        _structure_score(*left)
        + _structure_score(*right)
        - _structure_score(*parent)[:, None]
    )
    gains *= np.minimum(left[1], right[1]) >= min_child_weight[:, None]

    best_cuts = gains.argmax(axis=1)
    gain = gains.max(axis=1)
    is_valid = gain > np.maximum(min_gain, _MIN_SPLIT_GAIN)
    best_right = right[:, np.arange(len(best_cuts)), best_cuts] * is_valid
    gradients, hessians = np.dstack([parent - best_right, best_right])
    splits = (
        np.where(is_valid, best_cuts, num_slots),
        gain * is_valid,
        -gradients / (hessians + _RIDGE),
    )
    bounds = pairwise(accumulate(node_counts, initial=0))
    return [
        _NodeSplits(*(column[start:stop] for column in splits))
        for start, stop in bounds
    ]


class _Booster:
    """Tracks the finished and partial trees of one model, without accessing row data."""

    def __init__(
        self, fit_index: int, fit: Fit, class_counts: ClassCounts, bins: FeatureBins
    ):
        self._number = fit_index
        self._fit = fit
        self._classes = class_counts
        self._bins = bins
        self._random = np.random.default_rng(SEED)
        self._growing: list[PartialTree] = []
        self._trees: list[Tree] = []
        self._gains = np.zeros(len(RISK_FEATURES))

    def next_trees(self) -> list[PartialTree]:
        """Return the trees that must be passed to :meth:`grow` after the next pass."""
        trees, self._growing = self._growing, []
        remaining = self._fit.settings.trees - len(self._trees) - len(trees)
        if remaining > 0:
            trees.append(self._plant(is_last=remaining == 1))
        return trees

    def grow(
        self, tree: PartialTree, splits: _NodeSplits
    ) -> tuple[PartialTree, list[float]] | None:
        """Add a level to a tree. At full depth, return the tree and its leaf values."""
        np.add.at(
            self._gains,
            self._bins.slot_features.take(splits.cuts, mode="clip"),
            splits.gains,
        )
        tree = tree._replace(cuts=(*tree.cuts, *splits.cuts.tolist()))
        if tree.open_nodes < 2**self._fit.settings.depth:
            self._growing.append(tree)
            return None
        leaves = (self._fit.settings.learning_rate * splits.steps).ravel().tolist()
        self._trees.append(self._subtree(tree.cuts, leaves))
        return tree, leaves

    def result(self, confusion_matrix: np.ndarray) -> FittedTrees:
        """Return the fitted model, given its held-out confusion matrix (label by prediction)."""
        (_, fp), (fn, tp) = confusion_matrix.tolist()
        importances = self._gains / (self._gains.sum() or 1)
        return FittedTrees(
            TreeEnsemble(RISK_FEATURES, 0.0, tuple(self._trees)),
            self._fit.settings,
            self._classes,
            dict(zip(RISK_FEATURES, importances.tolist())),
            2 * tp / (2 * tp + fp + fn) if tp else 0.0,
        )

    def _plant(self, is_last: bool) -> PartialTree:
        settings = self._fit.settings
        features = self._random.permutation(len(RISK_FEATURES)).tolist()
        return PartialTree(
            fit=self._number,
            held_out=self._fit.held_out,
            # Skip class weighting unless both classes are present.
            positive_weight=(
                self._classes.positive_weight() if all(self._classes) else 1.0
            ),
            row_share=settings.row_share,
            salt=int.from_bytes(self._random.bytes(8), "little") | 1,
            features=tuple(
                features[: max(1, int(settings.feature_share * len(features)))]
            ),
            is_last=is_last,
        )

    def _subtree(
        self, cuts: Sequence[int], leaves: Sequence[float], node: int = 0
    ) -> Tree:
        if node >= len(cuts):
            return leaves[node - len(cuts)]
        left = self._subtree(cuts, leaves, 2 * node + 1)
        if cuts[node] == len(self._bins.slot_features):
            return left
        return self._bins.split_after(
            cuts[node], left, self._subtree(cuts, leaves, 2 * node + 2)
        )


def _structure_score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + _RIDGE)
