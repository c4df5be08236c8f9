"""Quantile binning of training features into candidate split thresholds for tree models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from swipewatch.models.classifiers import Split, Tree
from swipewatch.operators.features import RISK_FEATURES

MAX_BINS = 64

# Quantiles are estimated from a sample of about this many rows per bin.
SAMPLED_PER_BIN = 1_000

# Maximum number of bin combinations for features bundled into one joint histogram.
_BUNDLE_BINS = 1_024


@dataclass(frozen=True)
class FeatureBins:
    """Bin edges per feature: the lower bound of every bin except the first.

    Bins are numbered consecutively across all features; this global index is called a *slot*.
    """

    edges: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, rows: DataFrame, max_bins: int = MAX_BINS) -> FeatureBins:
        """Fit approximately equal-frequency bins.

        ``rows`` must have non-null features and a random long ``seed`` column.
        """
        min_max_exprs = [array(F.min(name), F.max(name)) for name in RISK_FEATURES]
        count, *ranges = rows.agg(F.count("*"), *min_max_exprs).first()
        sample_modulus = max(1, count // (SAMPLED_PER_BIN * max_bins))
        sample = (
            rows.filter(col("seed") % sample_modulus == 0)
            .select(*RISK_FEATURES)
            .toArrow()
        )
        # Include the min and max so that a rare flag missing from the sample can still be split on.
        values = [
            np.append(column, min_max)
            for column, min_max in zip(sample.columns, ranges)
        ]
        return cls(
            tuple(quantile_edges(feature_values, max_bins) for feature_values in values)
        )

    @cached_property
    def slot_features(self) -> np.ndarray:
        """The feature index of each slot."""
        return np.repeat(
            np.arange(len(self.edges)), [len(edges) + 1 for edges in self.edges]
        )

    @cached_property
    def first_slots(self) -> np.ndarray:
        """The slot of each feature's lowest bin."""
        return self.slot_features.searchsorted(np.arange(len(self.edges)))

    @cached_property
    def bundles(self) -> list[list[int]]:
        """The number of bins per feature, in consecutive bundles that share a joint histogram."""
        bundles: list[list[int]] = []
        for num_bins in (len(edges) + 1 for edges in self.edges):
            if not bundles or math.prod(bundles[-1]) * num_bins > _BUNDLE_BINS:
                bundles.append([])
            bundles[-1].append(num_bins)
        return bundles

    @cached_property
    def feature_bundles(self) -> list[int]:
        """The bundle index of each feature."""
        return [index for index, shape in enumerate(self.bundles) for _ in shape]

    def slot_columns(self) -> list[Column]:
        """Return columns mapping each feature's value to its slot, aliased to the feature name."""
        # Without a higher-order function, codegen would produce a method too large to compile.
        return [
            expr(
                f"transform(array({name}), value -> {_slot_sql(edges, offset)})[0]"
            ).alias(name)
            for name, edges, offset in zip(RISK_FEATURES, self.edges, self.first_slots)
        ]

    def bundled(self, slots: np.ndarray) -> np.ndarray:
        """Convert (feature, row) slots to (bundle, row) indices into the joint histograms."""
        bins = iter(slots - self.first_slots[:, None])
        indices = [
            np.ravel_multi_index([next(bins) for _ in shape], shape)
            for shape in self.bundles
        ]
        return np.array(indices, np.min_scalar_type(max(map(math.prod, self.bundles))))

    def unbundled(self, joint_histograms: Sequence[np.ndarray]) -> np.ndarray:
        """Marginalize each bundle's per-node joint histogram into sums by node and slot."""
        by_feature = []
        for sums, shape in zip(joint_histograms, self.bundles):
            for num_bins in shape:
                by_bin = sums.reshape(len(sums), num_bins, -1)
                by_feature.append(by_bin.sum(axis=2))
                sums = by_bin.sum(axis=1)
        return np.hstack(by_feature)

    def split_after(self, slot: int, left: Tree, right: Tree) -> Split:
        """Build a split on the raw feature between ``slot`` and the next. Nulls are routed as 0."""
        feature = self.slot_features[slot]
        threshold = float(self.edges[feature][slot - self.first_slots[feature]])
        return Split(RISK_FEATURES[feature], threshold, threshold > 0, left, right)


def quantile_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return approximately equal-frequency bin edges, each midway between two observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return midpoints
    bin_indices = (counts.cumsum() - counts / 2) * max_bins // len(values)
    return midpoints[np.diff(bin_indices) > 0]


def _slot_sql(edges: np.ndarray, first_slot: int) -> str:
    """Build a SQL expression that finds the slot of ``value`` by binary search over the edges."""
    if not len(edges):
        return str(first_slot)
    middle = len(edges) // 2
    lower = _slot_sql(edges[:middle], first_slot)
    upper = _slot_sql(edges[middle + 1 :], first_slot + middle + 1)
    return f"if(value < double('{float(edges[middle])!r}'), {lower}, {upper})"
