"""Test cube-method balanced sampling and source mixing."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from swipewatch.llm import cube, mixing
from swipewatch.llm.mixing import MixtureConfig
from swipewatch.llm.queries import MIXTURE
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_sorted_tuples, collect_sorted

SMALL_BLOCKS = replace(MIXTURE, block_units=128)


@pytest.mark.parametrize(
    "sizes", [[0] * 30, [7] * 30, [9_000] + [1] * 29, range(30, 0, -1)]
)
@pytest.mark.parametrize("leave", [2, 10, 30])
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(
    sizes, leave
):
    sizes = np.array(sizes, float)
    rng = np.random.default_rng(0)
    initial_probs = rng.random(30)
    probs = cube.run_flight_phase(initial_probs, sizes, leave, rng)
    probs = cube.run_flight_phase_largest_first(probs, sizes, rng)
    assert (probs.sum(), probs @ sizes) == pytest.approx(
        (initial_probs.sum(), initial_probs @ sizes)
    )
    assert np.isin(probs, (0, 1)).sum() >= 28 and 0 <= probs.min() <= probs.max() <= 1
    selected = cube.land(probs, sizes)
    assert (
        set(selected) == {0, 1}
        and abs((selected - initial_probs) @ sizes) <= sizes.max() / 2 + 1e-6
    )


def test_flight_phase_preserves_inclusion_probabilities():
    sizes = np.arange(12.0, 0, -1) ** 2
    rng = np.random.default_rng(1)
    initial_probs = np.linspace(0.1, 0.9, 12)
    trials = [
        cube.run_flight_phase_largest_first(
            cube.run_flight_phase(initial_probs, sizes, 5, rng), sizes, rng
        )
        for _ in range(1_500)
    ]
    assert np.mean(trials, axis=0) == pytest.approx(initial_probs, abs=0.045)


def test_targets_follow_weights_and_redistribute_excess():
    sizes = {"b": 1_000, None: 10, "a": 400, "B": 100, "é": 0, "ü": 490}
    # Sources B, a, b, é, ü, null get weights 3, 1, 2, 3, 1, 2 and share a 3,000-word budget.
    expected = {"B": 200, "a": 695, "b": 1_390, "é": 0, "ü": 695, None: 20}
    assert MIXTURE.targets(sizes) == expected
    assert MixtureConfig({"a": 1, "b": 9}, budget=5).targets({"a": 7, "c": 5}) == {
        "a": 7,
        "c": 0,
    }
    with pytest.raises(ValueError, match="weight"):
        MixtureConfig([]).targets(sizes)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    sources = ["a", "hot", "hot", "hot", "hot", "x", "y", "z", None]
    regular_rows = [
        (n, "w " * rng.randrange(80), None, rng.choice(sources))
        for n in range(100, 1_700)
    ]
    edge_case_rows = [(*row, None, "x") for row in make_edge_case_rows(500)]
    return (
        regular_rows
        + edge_case_rows
        + [(5_000, "same row", None, "hot")] * 700
        + [(5_001, None, None, "zero")]
    )


@pytest.fixture(scope="module")
def drawn(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    return mixing.sample_mixture(docs, SMALL_BLOCKS).collect()


def test_each_source_meets_word_and_document_targets(rows, drawn):
    expected = [
        (doc_id, source, len(split_words(text))) for doc_id, text, _, source in rows
    ]
    assert to_sorted_tuples(row[:3] for row in drawn) == to_sorted_tuples(expected)
    by_source = defaultdict(list)
    for row in drawn:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in MIXTURE.targets(sizes).items():
        source_rows, rate = by_source[source], target / max(sizes[source], 1)
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sizes[source], float(target))
        }
        assert all(abs(row.copies - rate) < 1 for row in source_rows)
        sampled_words = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_words - target) <= max(row.size for row in source_rows) / 2
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 2


def test_mixture_matches_sampled_copies_regardless_of_row_order(spark, rows, drawn):
    docs = with_conflicting_columns(documents(spark, rows[::-1])).repartition(3)
    mixed_df = mixing.mix_sources(docs, SMALL_BLOCKS)
    assert mixed_df.dtypes == docs.dtypes
    expected = Counter(row[:2] for row in drawn for _ in range(row.copies))
    assert Counter(collect_sorted(mixed_df, "doc_id", "source")) == expected


def test_empty_input_returns_no_rows(no_docs):
    assert mixing.sample_mixture(no_docs, MIXTURE).collect() == []
