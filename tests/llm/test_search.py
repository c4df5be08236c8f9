"""Test top-k inner product search against brute-force scoring of all pairs."""

import math
import operator

import numpy as np
import pyarrow as pa
import pytest

from swipewatch.llm import search
from swipewatch.sources.tables import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted


def vectors(spark, rows):
    df = with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<double>")
    )
    return search.quantize_vectors(df, 256)


def brute_force_top_k(rows, query_ids, k):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(map(operator.mul, quantized[query_id], quantized[vec_id]))
            for vec_id in quantized
        }
        top_ids = sorted(
            quantized.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def test_upper_bounds_tighten_monotonically_to_exact_score():
    matrix = np.random.default_rng(0).integers(-200, 200, (50, 64))
    levels = [
        search.segment_statistics(matrix, length) for length in search.SEGMENT_LENGTHS
    ]
    bounds = np.array([level @ level.T for level in (*levels, matrix)])
    assert (np.diff(bounds, axis=0) <= 1e-6).all()


def test_prunes_most_pairs_of_smooth_vectors(monkeypatch):
    matrix = np.random.default_rng(1).integers(-20, 21, (5_000, 64)).cumsum(axis=1)
    table = pa.table({"id": range(5_000), "vector": list(matrix)})
    exact_pair_counts = []
    original_products = search._products

    def spy_products(left, right, indices, columns):
        exact_pair_counts.append(len(indices) * (left.dtype == np.int64))
        return original_products(left, right, indices, columns)

    monkeypatch.setattr(search, "_products", spy_products)
    search._search_blocks(table[:20], table, 5, search.SEGMENT_LENGTHS)
    assert sum(exact_pair_counts) < 0.02 * 20 * 5_000


@pytest.mark.parametrize("block_components", [search.BLOCK_COMPONENTS, 3_000])
def test_matches_brute_force_with_ties_and_mixed_dimensions(spark, block_components):
    rng = np.random.default_rng(2)
    rows = [(n, rng.normal(0, rng.random(), 37).tolist()) for n in range(-30, 500)]
    rows += [(n, [0.3] * 37) for n in range(500, 800)]
    rows += [(800, []), (802, [0.0] * 37), (804, [-1.0, 2.0]), (806, [5.0] * 40)]
    rows += [(900 + n, [4e6 + n / 256, -4e6]) for n in range(8)]
    vectors_df = vectors(spark, rows)
    queries_df = vectors_df.filter("id % 2 = 0")
    top_k_df = search.top_inner_products(
        queries_df, vectors_df, 5, (12, 4, 2), block_components
    )
    assert collect_sorted(top_k_df) == list(
        brute_force_top_k(rows, [n for n, _ in rows if n % 2 == 0], 5)
    )


@pytest.mark.parametrize("extreme", [-128, 128, -32_769])
def test_scores_are_exact_at_integer_dtype_boundaries(spark, extreme):
    components = [
        [extreme] * 40,
        [extreme, 1] * 20,
        [-1, extreme] * 20,
        [3] * 40,
        [127] * 40,
    ]
    rows = [(n, [x / 256 for x in vector]) for n, vector in enumerate(components)]
    vectors_df = vectors(spark, rows)
    for ids in ([0, 1], [3, 4]):
        top_k_df = search.top_inner_products(
            vectors_df.filter(vectors_df.id.isin(ids)), vectors_df, 3
        )
        assert collect_sorted(top_k_df) == list(brute_force_top_k(rows, ids, 3))


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [-0.001, 1.0]), (3, [0.5, 0.5])]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e300, 1.0],
    ]
    ignored_rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        valid_rows[0],
        (3, [0.1, 0.9]),
    ]
    vectors_df = vectors(spark, valid_rows + ignored_rows)
    top_k_df = search.top_inner_products(vectors_df, vectors_df, 5)
    assert collect_sorted(top_k_df) == list(brute_force_top_k(valid_rows, [1, 2, 3], 5))


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = vectors(spark, rows)
    assert search.top_inner_products(vectors_df, vectors_df, 5).collect() == []
