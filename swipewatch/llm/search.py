"""Exact top-k inner product search that prunes candidates using per-segment statistics.

For a segment of ``n`` components, the squared distance between two vectors is at least
``n * ((mean_q - mean_x) ** 2 + (std_q - std_x) ** 2)``. The vectors of segment means and standard
deviations, scaled by ``sqrt(n)``, therefore give a lower bound on the true distance. They also
preserve the norms, and ``2 q.x = |q|^2 + |x|^2 - distance^2``, so the inner product of the
statistics is an upper bound on the true inner product.

Each pair is checked from coarse to fine segments and pruned once its bound cannot beat the query's
current k-th best score. Only pairs that pass every level are scored, using integer arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
    zeroifnull,
)

from swipewatch.session import ship_package
from swipewatch.sources.storage import checkpoint_reliably

SEGMENT_LENGTHS = (32, 8, 2)

# A task holds one block of queries and one of candidates, each with about this many components.
BLOCK_COMPONENTS = 1 << 21

_MAX_SQUARED_NORM = 2.0**62
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 1_024
_COMPONENT_BATCH_SIZE = 1 << 20
_NO_SCORE = -np.iinfo(np.int64).max
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def quantize_vectors(
    rows: DataFrame, scale: float, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``id`` and ``vector``, with each component ``x`` quantized to ``floor(scale * x)``.

    Drops rows with a null id, a null vector, a null or non-finite component, or a scaled norm of
    2 ** 31 or more, whose scores could overflow a long. Duplicate ids are deduplicated by keeping
    the greatest vector. Other columns are ignored.
    """
    scaled = transform(vector_col, lambda x: x.cast("double") * scale)
    vectors = rows.select(col(id_col).cast("long").alias("id"), scaled.alias("vector"))
    # Null, infinite and NaN components propagate to the sum. Spark orders NaN above all numbers.
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    valid_df = vectors.filter(
        col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    floored = transform(F.max("vector"), lambda x: floor(x)).alias("vector")
    return checkpoint_reliably(valid_df.groupBy("id").agg(floored))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs come from :func:`quantize_vectors`. Candidates with the query's own id are excluded,
    ties go to the smaller id, and a query gets fewer rows only if there are fewer candidates.
    Shorter vectors are zero-padded. Each pair of query and candidate blocks is processed in one
    task, which emits up to ``k`` rows per query; nothing is broadcast.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    ship_package(spark)
    queries, query_blocks = _prepare_for_blocking(queries, block_components)
    candidates, blocks_for_size = _prepare_for_blocking(candidates, block_components)
    blocks_for_parallelism = math.ceil(
        spark.sparkContext.defaultParallelism / query_blocks
    )
    candidate_blocks = max(blocks_for_size, blocks_for_parallelism)

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_blocks(query_table, candidate_table, k, segment_lengths)

    def group_by_blocks(
        vectors: DataFrame, query_block: Column, candidate_block: Column
    ):
        blocked = vectors.select(
            "id", "vector", query_block.alias("q"), candidate_block.alias("c")
        )
        return blocked.groupBy("q", "c")

    matches = (
        group_by_blocks(
            queries, _block_id(query_blocks), _explode_block_ids(candidate_blocks)
        )
        .cogroup(
            group_by_blocks(
                candidates,
                _explode_block_ids(query_blocks),
                _block_id(candidate_blocks),
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return each vector's segment means, then standard deviations, scaled by ``sqrt(length)``."""
    segments = vectors.reshape(len(vectors), vectors.shape[1] // length, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)


def _prepare_for_blocking(
    vectors: DataFrame, block_components: int
) -> tuple[DataFrame, int]:
    """Return the vectors downcast to the narrowest integer type that fits, and their block count.

    The type matters because a vector is shuffled once for every block of the other side.
    """
    magnitude = greatest(array_max("vector"), -1 - array_min("vector"))
    num_rows, width, max_magnitude = vectors.agg(
        count("*"), F.max(size("vector")), zeroifnull(F.max(magnitude))
    ).first()
    dtype = next(
        name
        for name, bits in _INTEGER_BITS.items()
        if max_magnitude.bit_length() < bits
    )
    num_blocks = max(
        1, min(num_rows, math.ceil(num_rows * max(width or 0, 32) / block_components))
    )
    return (
        vectors.withColumn("vector", col("vector").cast(f"array<{dtype}>")),
        num_blocks,
    )


def _block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


@dataclass(frozen=True)
class _Block:
    """Vectors sorted by id, with their segment statistics from coarse to fine."""

    ids: np.ndarray
    vectors: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, width: int, segment_lengths: Sequence[int]) -> _Block:
        rows = rows.sort_by("id")
        components = pc.list_flatten(rows["vector"]).to_numpy()
        vectors = np.zeros((len(rows), width), components.dtype)
        vectors[np.arange(width) < _vector_lengths(rows)[:, None]] = components
        levels = [segment_statistics(vectors, length) for length in segment_lengths]
        return cls(rows["id"].to_numpy(), vectors, levels)

    def __getitem__(self, key: slice) -> _Block:
        return _Block(
            self.ids[key], self.vectors[key], [level[key] for level in self.levels]
        )

    @property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.levels[0], axis=1)


def _vector_lengths(rows: pa.Table) -> np.ndarray:
    return pc.list_value_length(rows["vector"]).to_numpy()


def _search_blocks(
    query_rows: pa.Table,
    candidate_rows: pa.Table,
    k: int,
    segment_lengths: Sequence[int],
) -> pa.Table:
    max_length = max(
        _vector_lengths(rows).max(initial=1) for rows in (query_rows, candidate_rows)
    )
    width = max_length + -max_length % math.lcm(*segment_lengths)
    queries = _Block.of(query_rows, width, segment_lengths)
    candidates = _Block.of(candidate_rows, width, segment_lengths)

    scores = np.full((len(queries.ids), k), _NO_SCORE)
    ids = np.zeros_like(scores)
    for offset in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        batch = slice(offset, offset + _QUERY_BATCH_SIZE)
        start = 0
        while start < len(candidates.ids):
            # Start with small batches, since nothing can be pruned until a query has k scores.
            stop = start + min(start + k, _CANDIDATE_BATCH_SIZE)
            new_pairs = _find_pairs_above_threshold(
                queries[batch], candidates[start:stop], scores[batch, -1]
            )
            ids[batch], scores[batch] = _merge_top_k(
                ids[batch], scores[batch], *new_pairs
            )
            start = stop

    has_score = scores != _NO_SCORE
    query_ids = queries.ids.repeat(has_score.sum(axis=1))
    return pa.table(
        {"query_id": query_ids, "vec_id": ids[has_score], "score": scores[has_score]}
    )


def _find_pairs_above_threshold(
    queries: _Block, candidates: _Block, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate id and score of each pair scoring above ``thresholds``.

    Candidates are processed in id order, so one that only equals the threshold loses the tie-break.
    """
    tolerance = 1e-9 * queries.norms * candidates.norms.max()
    cutoffs = thresholds + 1 - tolerance
    rows, columns = np.nonzero(
        queries.levels[0] @ candidates.levels[0].T >= cutoffs[:, None]
    )
    for left, right in zip(queries.levels[1:], candidates.levels[1:]):
        # While many pairs remain, a full matrix product is cheaper than gathering each pair.
        dense = 32 * len(rows) > len(left) * len(right)
        bounds = (
            (left @ right.T)[rows, columns]
            if dense
            else _products(left, right, rows, columns)
        )
        unpruned = np.flatnonzero(bounds >= cutoffs[rows])
        rows, columns = rows[unpruned], columns[unpruned]
    scores = _products(queries.vectors, candidates.vectors, rows, columns)
    ids = candidates.ids
    is_match = (scores > thresholds[rows]) & (queries.ids[rows] != ids[columns])
    return rows[is_match], ids[columns[is_match]], scores[is_match]


def _products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each indexed pair in 64 bits, regardless of the input dtype."""
    dtype = np.promote_types(left.dtype, np.int64)
    products = np.empty(len(rows), dtype)
    batch_size = 1 + _COMPONENT_BATCH_SIZE // left.shape[1]
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        pairs = left.take(rows[batch], axis=0), right.take(columns[batch], axis=0)
        products[batch] = np.einsum("ij,ij->i", *pairs, dtype=dtype)
    return products


def _merge_top_k(
    ids: np.ndarray,
    scores: np.ndarray,
    new_rows: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored pairs into each query's running top-k ids and scores."""
    num_queries, k = scores.shape
    rows = np.append(np.arange(num_queries).repeat(k), new_rows)
    ids = np.append(ids, new_ids)
    scores = np.append(scores, new_scores)
    order = np.lexsort((ids, -scores, rows))
    top_k = order[
        rows[order].searchsorted(np.arange(num_queries))[:, None] + np.arange(k)
    ]
    return ids[top_k], scores[top_k]
