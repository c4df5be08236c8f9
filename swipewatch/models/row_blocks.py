"""Training data cached on the executors between boosting passes.

Rows stay in their partitions as blocks of arrays, along with each fit's current log odds. Each pass
sends the partial trees to the executors and tree-reduces histograms by node and bin. Like Spark ML,
this uses an RDD, because hundreds of passes over the same arrays gain nothing from query planning.

Rows with the same label and the same bin for every feature form a *cell*. No tree can distinguish
them, so log odds and derivatives are computed once per cell. Sampling is still per row, and each
cell is weighted by its sampled row count, so the histograms exactly match a row-level aggregation.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import accumulate, chain, groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import xxhash64

from swipewatch.models.bins import FeatureBins
from swipewatch.operators.features import RISK_FEATURES, RISK_LABEL
from swipewatch.session import ship_package
from swipewatch.sources import storage

BLOCK_ROWS = 200_000

# Checkpoint interval: the maximum number of passes to recompute after an executor is lost.
CHECKPOINT_PASSES = 25

# Cache interval, in passes. Re-caching the blocks costs more than reapplying a few trees.
_CACHE_PASSES = 5

# Derivatives are rounded to multiples of this, so their sums are exact and order-independent.
_QUANTIZATION_STEP = 2.0**-20

_SUMS_PER_TASK = 64


class PartialTree(NamedTuple):
    """A tree under construction: its fit index, row and feature sampling, and current splits.

    ``cuts`` has the last slot that goes left for every node of the finished levels, in level order.
    """

    fit: int
    held_out: int | None
    positive_weight: float
    row_share: float
    salt: int
    features: tuple[int, ...]
    is_last: bool
    cuts: tuple[int, ...] = ()

    @property
    def open_nodes(self) -> int:
        """The number of nodes in the first unfinished level."""
        return len(self.cuts) + 1


class _CellSample(NamedTuple):
    """The cells that contain sampled rows, with their sampled row counts and ``bundles``."""

    cells: np.ndarray
    counts: np.ndarray
    bundles: np.ndarray


class Block(NamedTuple):
    """A batch of training rows, grouped into cells.

    ``cells``, ``folds`` and ``seeds`` are indexed by row. The other arrays are indexed by cell:
    ``beyond`` holds a bitmask per cut of the cells that go right, ``bundles`` the index into each
    joint histogram, and ``log_odds`` the current value for each fit.
    """

    bins: FeatureBins
    cells: np.ndarray
    folds: np.ndarray
    seeds: np.ndarray
    beyond: np.ndarray
    bundles: np.ndarray
    labels: np.ndarray
    log_odds: tuple[np.ndarray, ...]

    def boosted(
        self, finished_trees: Sequence[tuple[PartialTree, list[float]]]
    ) -> Block:
        """Return a copy with each finished tree's leaf values added to its fit's log odds."""
        log_odds = list(self.log_odds)
        for tree, leaves in finished_trees:
            updated = (np.take(leaves, self._nodes(tree)) + log_odds[tree.fit]).astype(
                np.float32
            )
            # Once a fit is complete, only its predicted class is needed.
            log_odds[tree.fit] = updated > 0 if tree.is_last else updated
        return self._replace(log_odds=tuple(log_odds))

    def histograms(self, trees: Sequence[PartialTree]) -> np.ndarray:
        """Return the gradient and Hessian of the loss, summed by open node and slot."""
        trees_by_fit = [
            list(group) for _, group in groupby(trees, operator.attrgetter("fit"))
        ]
        histograms = {}
        count_sampled_rows = cache(self._drawn_by_fold)

        @cache
        def sample(salt: int, row_share: float, held_out: int | None) -> _CellSample:
            return self._draw(count_sampled_rows(salt, row_share), held_out)

        # Fits with the same held-out fold share samples. Sampling every row needs no salt.
        for held_out in {tree.held_out for tree in trees}:
            for i, group in enumerate(trees_by_fit):
                if group[0].held_out == held_out:
                    samples = [
                        sample(t.salt * (t.row_share < 1), t.row_share, held_out)
                        for t in group
                    ]
                    histograms[i] = self._fit_histograms(group, samples)
            sample.cache_clear()
        packed = np.concatenate([histograms[i] for i in range(len(trees_by_fit))])
        return np.stack([packed.real, packed.imag])

    def confusion(self, held_out: Sequence[int | None]) -> np.ndarray:
        """Return each fit's confusion matrix (label by prediction) on its held-out rows."""
        cells_by_fold = {fold: self.cells[self.folds == fold] for fold in set(held_out)}
        cell_codes = (2 * self.labels + (scores > 0) for scores in self.log_odds)
        row_codes = (
            codes.take(cells_by_fold[fold]) for codes, fold in zip(cell_codes, held_out)
        )
        return np.reshape(
            [np.bincount(codes, minlength=4) for codes in row_codes], (-1, 2, 2)
        )

    def _drawn_by_fold(self, salt: int, row_share: float) -> np.ndarray:
        """Count the sampled rows by fold and cell."""
        rows = np.flatnonzero(self.seeds * np.uint64(salt) < int(row_share * 2**64))
        num_folds = int(self.folds.max()) + 1
        num_cells = len(self.labels)
        indices = self.folds.take(rows).astype(np.intp) * num_cells + self.cells.take(
            rows
        )
        return (
            np.bincount(indices, minlength=num_folds * num_cells)
            .astype(np.int32)
            .reshape(num_folds, num_cells)
        )

    def _draw(self, fold_counts: np.ndarray, held_out: int | None) -> _CellSample:
        counts = fold_counts[np.arange(len(fold_counts)) != held_out].sum(
            axis=0, dtype=np.int32
        )
        cells = np.flatnonzero(counts > 0)
        return _CellSample(cells, counts.take(cells), self.bundles.take(cells, axis=1))

    def _fit_histograms(
        self, trees: Sequence[PartialTree], samples: Sequence[_CellSample]
    ) -> np.ndarray:
        """Sum the :meth:`_derivatives` for one fit's trees by open node and slot."""
        derivatives = self._derivatives(trees[0])
        sizes = [tree.open_nodes for tree in trees]
        joint_hists = [
            np.zeros((sum(sizes), math.prod(shape)), complex)
            for shape in self.bins.bundles
        ]
        is_sampled = np.zeros((sum(sizes), len(RISK_FEATURES)), bool)
        for tree, sample, bounds in zip(
            trees, samples, pairwise(accumulate(sizes, initial=0))
        ):
            nodes = self._nodes(tree).take(sample.cells)
            tree_slice = slice(*bounds)
            cell_sums = derivatives.take(sample.cells)
            cell_sums *= sample.counts
            for bundle in {
                self.bins.feature_bundles[feature] for feature in tree.features
            }:
                hist = joint_hists[bundle][tree_slice]
                offsets = nodes.astype(np.min_scalar_type(hist.size)) * hist.shape[1]
                np.add.at(
                    hist.ravel(),
                    (offsets + sample.bundles[bundle]).astype(np.intp),
                    cell_sums,
                )
            is_sampled[tree_slice, tree.features] = True
        return self.bins.unbundled(joint_hists) * is_sampled.take(
            self.bins.slot_features, axis=1
        )

    def _nodes(self, tree: PartialTree) -> np.ndarray:
        """Return the left-to-right index of the open node that each cell reaches."""
        nodes = np.zeros(len(self.labels), np.min_scalar_type(tree.open_nodes))
        node_masks = np.full((1, self.beyond.shape[1]), 255, np.uint8)
        while (width := len(node_masks)) < tree.open_nodes:
            right = node_masks & self.beyond.take(
                tree.cuts[width - 1 : 2 * width - 1], axis=0
            )
            nodes += nodes + np.unpackbits(
                np.bitwise_or.reduce(right), count=len(nodes)
            )
            node_masks = np.concatenate([node_masks ^ right, right], axis=1).reshape(
                2 * width, -1
            )
        return nodes

    def _derivatives(self, tree: PartialTree) -> np.ndarray:
        """Return the gradient and Hessian for one row of each cell.

        They are packed into a complex number so that both can be summed in one operation.
        """
        with np.errstate(over="ignore"):
            probs = 1 / (1 + np.exp(-self.log_odds[tree.fit], dtype=np.float64))
        scales = np.where(
            self.labels,
            tree.positive_weight / _QUANTIZATION_STEP,
            1 / _QUANTIZATION_STEP,
        )
        packed = np.empty(len(probs), complex)
        packed.real = np.rint(scales * (probs - self.labels)) * _QUANTIZATION_STEP
        packed.imag = np.rint(scales * (probs * (1 - probs))) * _QUANTIZATION_STEP
        return packed


def bin_rows(rows: DataFrame, bins: FeatureBins) -> DataFrame:
    """Bin features into slots, keep the label, ``fold`` and ``seed``, and add a ``cell`` hash."""
    binned_df = rows.select(*bins.slot_columns(), RISK_LABEL, "fold", "seed")
    return binned_df.withColumn("cell", xxhash64(*RISK_FEATURES, RISK_LABEL))


class RowBlocks:
    """The output of :func:`bin_rows`, cached as an RDD of blocks."""

    def __init__(
        self, rows: DataFrame, bins: FeatureBins, fits: int, num_partitions: int
    ):
        ship_package(rows.sparkSession)
        storage.enable_checkpoints(rows.sparkSession)
        # Range partitioning co-locates a cell's rows but can split a cell too large for one task.
        sorted_df = rows.repartitionByRange(
            num_partitions, "cell", "seed"
        ).sortWithinPartitions("cell")
        train_df = sorted_df.select(*RISK_FEATURES, RISK_LABEL, "fold", "seed")
        self._blocks = train_df.rdd.mapPartitions(
            lambda partition: _as_blocks(partition, bins, fits)
        )
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._superseded = []
        self._uncached = ()
        self._updates = 0

    def boost(self, finished_trees: Sequence[tuple[PartialTree, list[float]]]) -> None:
        """Add finished trees to their fits. The update runs lazily in the next :meth:`total`."""
        self._uncached = (*self._uncached, *finished_trees)
        self._updates += 1
        should_checkpoint = self._updates % CHECKPOINT_PASSES == 0
        if should_checkpoint or self._updates % _CACHE_PASSES == 0:
            self._superseded.append(self._blocks)
            self._blocks, self._uncached = self._current(), ()
            self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        if should_checkpoint:
            self._blocks.checkpoint()

    def total(self, map_fn: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Apply ``map_fn`` to every block and sum the results in one Spark job."""
        depth = max(
            1, math.ceil(math.log(self._blocks.getNumPartitions(), _SUMS_PER_TASK))
        )
        sums = self._current().map(map_fn).treeReduce(operator.add, depth)
        while self._superseded:
            self._superseded.pop().unpersist()
        return sums

    def close(self) -> None:
        """Unpersist all cached blocks."""
        for blocks in (self._blocks, *self._superseded):
            blocks.unpersist()

    def _current(self) -> RDD[Block]:
        trees = self._uncached
        return self._blocks.map(lambda block: block.boosted(trees))


def _as_blocks(rows: Iterable[Row], bins: FeatureBins, fits: int) -> Iterator[Block]:
    row_iter = iter(rows)
    num_columns = len(RISK_FEATURES) + 3
    # An unsplit node has a sentinel cut past the last slot, which no feature exceeds.
    cut_features = [*bins.slot_features, 0]
    while len(
        values := np.fromiter(
            chain.from_iterable(islice(row_iter, BLOCK_ROWS)), np.int64
        )
    ):
        keys, (folds, seeds) = np.split(values.reshape(-1, num_columns).T, [-2])
        is_cell_start = np.append(True, np.diff(keys).any(axis=0))
        slots, (labels,) = np.split(keys.compress(is_cell_start, axis=1), [-1])
        right_masks = [
            np.packbits(slots[feature] > cut)
            for cut, feature in enumerate(cut_features)
        ]
        yield Block(
            bins,
            cells=is_cell_start.cumsum(dtype=np.int32) - 1,
            folds=folds.astype(np.int8),
            seeds=seeds.astype(np.uint64),
            beyond=np.array(right_masks),
            bundles=bins.bundled(slots),
            labels=labels.astype(np.int8),
            log_odds=(np.zeros(len(labels), np.float32),) * fits,
        )
