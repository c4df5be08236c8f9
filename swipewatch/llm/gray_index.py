"""Hamming distance search over fingerprints using a hierarchical index in Gray code order.

In Gray code order, adjacent fingerprints tend to differ in few bits. A run of sorted fingerprints
therefore shares a masked bit pattern, which is stored once in the parent node. A query accumulates
its distance from these patterns as it descends, and prunes a subtree once it exceeds the threshold.

Spark partitions the fingerprints into shards of bounded size, such that any pair within the
threshold shares at least one shard. Each shard is indexed and searched by a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from swipewatch.llm.lanes import NUM_SALT_BUCKETS, salt_bucket, explode_salt_buckets
from swipewatch.session import ship_package
from swipewatch.sources.storage import checkpoint_reliably

SHARD_ROWS = 2_048

# A shard that exceeds its target row count by this factor is split again.
MAX_SHARD_SKEW = 8

_BRANCHING_FACTOR = 4
_VISITS_AT_ONCE = 1 << 14


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all close pairs.

    ``nodes`` has a struct column ``node`` with ``rank`` as its first field and a unique long
    ``fingerprint``. Each shard links the members of a cluster to its lowest-ranked member, so it
    emits fewer edges than it has rows.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    ship_package(nodes.sparkSession)

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        members = shard["node"].combine_chunks().sort(by="rank")
        index = GrayIndex(members.field("fingerprint").to_numpy().view(np.uint64))
        roots = _find_component_roots(len(members), index.close_pairs(max_distance))
        non_roots = np.flatnonzero(roots != np.arange(len(members)))
        return pa.table(
            {"node": members.take(non_roots), "other": members.take(roots[non_roots])}
        )

    schema = nodes.select("node", col("node").alias("other")).schema
    return (
        _assign_shards(nodes, max_distance, shard_rows)
        .groupBy("shard")
        .applyInArrow(build_shard_edges, schema)
    )


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """A tree over fingerprints in Gray code order, stored level by level from the root.

    A node's mask covers the bits on which all its leaves agree, excluding its ancestors' masks.
    """

    def __init__(self, fingerprints: np.ndarray):
        self._order = gray_rank(fingerprints).argsort()
        self._leaves = fingerprints[self._order]
        ones, zeros = self._leaves, ~self._leaves
        self.levels = []
        while len(ones) > 1:
            starts = np.arange(0, len(ones), _BRANCHING_FACTOR)
            parent_ones, parent_zeros = (
                np.bitwise_and.reduceat(x, starts) for x in (ones, zeros)
            )
            uncovered_bits = ~np.repeat(parent_ones | parent_zeros, _BRANCHING_FACTOR)[
                : len(ones)
            ]
            self.levels.insert(
                0, ((ones | zeros) & uncovered_bits, ones & uncovered_bits)
            )
            ones, zeros = parent_ones, parent_zeros
        self.levels.insert(0, (ones | zeros, ones))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of each pair within ``max_distance`` once, in bounded batches."""
        queries = np.arange(len(self._leaves))
        stack = [(0, queries, np.zeros_like(queries), np.zeros(len(queries), np.uint8))]
        while stack:
            depth, *visits = stack.pop()
            if len(visits[0]) > _VISITS_AT_ONCE:
                stack.append((depth, *(column[_VISITS_AT_ONCE:] for column in visits)))
            queries, nodes, distances = (column[:_VISITS_AT_ONCE] for column in visits)

            masks, patterns = self.levels[depth]
            diff_bits = (self._leaves[queries] & masks[nodes]) ^ patterns[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            leaves_per_node = _BRANCHING_FACTOR ** (len(self.levels) - 1 - depth)
            has_earlier_leaf = nodes * leaves_per_node < queries
            candidates = np.flatnonzero((distances <= max_distance) & has_earlier_leaf)
            if leaves_per_node == 1:
                yield self._order[queries[candidates]], self._order[nodes[candidates]]
                continue
            children = (
                nodes[candidates, None] * _BRANCHING_FACTOR
                + np.arange(_BRANCHING_FACTOR)
            ).ravel()
            in_bounds = children < len(self.levels[depth + 1][0])
            parents = candidates.repeat(_BRANCHING_FACTOR)[in_bounds]
            stack.append(
                (depth + 1, queries[parents], children[in_bounds], distances[parents])
            )


def _find_component_roots(
    size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Map each index to the smallest index in its connected component, using union-find."""
    roots = np.arange(size)
    for left, right in pairs:
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots


def _assign_shards(nodes: DataFrame, max_distance: int, shard_rows: int) -> DataFrame:
    """Return (``shard``, ``node``) rows where close nodes share a shard and no shard is oversized.

    By the pigeonhole principle, close fingerprints agree on at least one of ``max_distance + 1``
    disjoint bands of bits, so each group is partitioned once per band. If many fingerprints agree
    on a band and skew a shard, that shard is split in the same way on the remaining bits.
    """
    max_rows = max(MAX_SHARD_SKEW * shard_rows, 2 ** min(max_distance + 1, 62))
    zero = lit(0).cast("long")
    groups = nodes.withColumns(
        {"mask": zero, "shard": zero, "count": lit(nodes.count())}
    )
    masks, assignments = [0], []
    while masks:
        sharded = _split_groups_by_bits(groups, masks, max_distance + 1, shard_rows)
        skewed_shards = (
            sharded.groupBy("mask", "shard").count().filter(col("count") > max_rows)
        )
        masks = skewed_shards.agg(collect_set("mask")).first()[0]
        if masks:
            all_salts = sequence(lit(0), lit(NUM_SALT_BUCKETS - 1))
            shard_sizes = explode_salt_buckets(
                skewed_shards.withColumn("lanes", all_salts)
            )
            salted = sharded.select("*", salt_bucket("node"))
            with_sizes = checkpoint_reliably(
                salted.join(shard_sizes, ["mask", "shard", "lane"], "left")
            )
            groups = with_sizes.dropna(subset="count")
            sharded = with_sizes.filter(col("count").isNull())
        assignments.append(sharded.select("shard", "node"))
    return reduce(DataFrame.union, assignments)


def _split_groups_by_bits(
    groups: DataFrame, masks: list[int], num_bands: int, shard_rows: int
) -> DataFrame:
    """Divide each group's unmasked bits into bands and hash-partition the group once per band."""
    map_entries = []
    for mask in masks:
        free_bits = [
            -(1 << 63) if bit == 63 else 1 << bit
            for bit in range(64)
            if not mask >> bit & 1
        ]
        band_masks = {
            mask + sum(free_bits[band::num_bands]) for band in range(num_bands)
        }
        map_entries += [
            lit(mask).cast("long"),
            lit(sorted(band_masks)).cast("array<long>"),
        ]
    exploded = groups.withColumn("mask", explode(create_map(*map_entries)[col("mask")]))
    pattern = col("node.fingerprint").bitwiseAND(col("mask"))
    bucket = pmod(xxhash64("shard", pattern), ceil(col("count") / shard_rows) + 1)
    return exploded.select(
        "node", "mask", xxhash64("shard", "mask", bucket).alias("shard")
    )
