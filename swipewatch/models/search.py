"""Hyperparameter search for boosted trees using cross-validation.

All fits share the same passes over the data. Each candidate is also fitted on all folds in those
passes, so the best model needs no separate refit.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame

from swipewatch.models.bins import MAX_BINS
from swipewatch.models.boosting import Fit, FittedTrees, TreeSettings, fit_multiple
from swipewatch.operators.splits import FOLDS, SEED

# Candidate values for each hyperparameter.
SEARCH_SPACE = {
    "trees": (100, 200, 300),
    "depth": (3, 4, 5),
    "learning_rate": (0.05, 0.1, 0.2),
    "row_share": (0.6, 0.8, 1.0),
    "feature_share": (0.6, 0.8, 1.0),
    "min_gain": (0.0, 0.1, 0.5, 1.0),
    "min_child_weight": (1.0, 3.0, 5.0),
}


@dataclass(frozen=True)
class SearchResult:
    """The best candidate fitted to all folds, and every candidate's mean F1 on held-out folds."""

    best: FittedTrees
    mean_f1: dict[TreeSettings, float]


def sample_tree_params(count: int = 20, seed: int = SEED) -> list[TreeSettings]:
    """Sample hyperparameter combinations uniformly from :data:`SEARCH_SPACE` without replacement."""
    samples = random.Random(seed).sample(
        list(itertools.product(*SEARCH_SPACE.values())), count
    )
    return [TreeSettings(**dict(zip(SEARCH_SPACE, values))) for values in samples]


def search(
    df: DataFrame, candidates: Sequence[TreeSettings], max_bins: int = MAX_BINS
) -> SearchResult:
    """Cross-validate candidates on labelled rows with a ``fold`` column. Ties go to the first."""
    specs = [
        Fit(settings, fold) for settings in candidates for fold in (*range(FOLDS), None)
    ]
    models = dict(zip(specs, fit_multiple(df, specs, max_bins)))
    mean_f1 = {
        settings: fmean(
            models[Fit(settings, fold)].held_out_f1 for fold in range(FOLDS)
        )
        for settings in candidates
    }
    return SearchResult(models[Fit(max(mean_f1, key=mean_f1.get))], mean_f1)
