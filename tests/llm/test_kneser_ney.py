"""Test the Kneser-Ney n-gram model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from swipewatch.llm import hash_arrays, kneser_ney
from swipewatch.llm.kneser_ney import NgramModel, fit_ngram_model, with_ngram_scores
from swipewatch.sources import storage
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_executed_plan, collect_sorted

START, END = " start", " end"


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.unigrams = Counter(
            word for text in texts for word in [*split_words(text), END]
        )
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = [0, *self.estimate(Counter(counts.values()))]
            counts = Counter(ngram[1:] for ngram in counts)
        self.histories = {
            history: (
                sum(next_counts.values()),
                sum(
                    self.discounts[len(history) + 1][min(n, 3)]
                    for n in next_counts.values()
                ),
            )
            for history, next_counts in self.followers.items()
        }

    @staticmethod
    def estimate(n):
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return discounts
        return kneser_ney.DEFAULT_DISCOUNTS

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def probability(self, history, word):
        backoff_prob = (
            self.probability(history[1:], word)
            if history
            else 1 / (len(self.unigrams) + 1)
        )
        if history not in self.histories:
            return backoff_prob
        count, (total, discount_mass) = (
            self.followers[history].get(word, 0),
            self.histories[history],
        )
        return (
            count
            - self.discounts[len(history) + 1][min(count, 3)]
            + discount_mass * backoff_prob
        ) / total

    def scores(self, text):
        counts = [self.unigrams[word] for word in [*split_words(text), END]]
        smoothed_total = self.unigrams.total() + 0.5 * (len(self.unigrams) + 1)
        base_score = sum(math.log10((count + 0.5) / smoothed_total) for count in counts)
        score = sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.ngrams(text)
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )


def assert_scores(docs, model, reference):
    scored_df = with_ngram_scores(docs, model)
    rows = collect_sorted(
        scored_df, "text", "n_tokens", "n_known", "base_score", "score", "perplexity"
    )
    assert len(rows) == docs.count()
    for text, *scores in rows:
        assert scores == pytest.approx(reference.scores(text), rel=1e-9), text


def make_training_rows():
    rng = random.Random(8)
    return make_edge_case_rows(2_000)[::2] + [
        (n, prose(rng, n % 40, "a b c")) for n in range(300)
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, order):
    rows = make_training_rows()
    train_df = with_conflicting_columns(documents(spark, rows)).coalesce(3)
    model = fit_ngram_model(train_df, order=order, bytes_per_shard=15_000)
    reference = ReferenceModel([text for _, text in rows], order)
    assert model.train_tokens == reference.unigrams.total()
    unseen_rows = [(n, prose(random.Random(n), 30, "a b c d")) for n in range(20)]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows(2_000) + unseen_rows + rows[-20:])
    )
    assert_scores(docs.coalesce(2), model, reference)


def test_model_too_large_to_mmap_uses_multistage_counts_and_joins(
    strained, monkeypatch
):
    monkeypatch.setattr(hash_arrays, "MAX_MAPPED_SHARDS", 4)
    monkeypatch.setattr(hash_arrays, "FAN_OUT", 2)
    rows = make_training_rows()
    model = fit_ngram_model(
        documents(strained, rows).coalesce(3), bytes_per_shard=5_000
    )
    assert {level.table.folder for level in model.levels} == {None}
    docs = with_conflicting_columns(
        documents(strained, make_edge_case_rows(2_000) + rows[-100:])
    ).coalesce(2)
    assert_scores(docs, model, ReferenceModel([text for _, text in rows], 3))


def test_reference_probabilities_sum_to_one_with_estimated_discounts():
    reference = ReferenceModel([text for _, text in make_training_rows()], 3)
    assert tuple(reference.discounts[3][1:]) != kneser_ney.DEFAULT_DISCOUNTS
    for history in [(START, START), ("a", "b"), ("never", "a"), ("a", "never")]:
        total = sum(
            reference.probability(history, word)
            for word in [*reference.unigrams, "other"]
        )
        assert total == pytest.approx(1)


def test_model_loads_from_remote_storage_and_scores_without_shuffle(
    spark, folder, monkeypatch
):
    docs = documents(spark, [(1, "a b a b c"), (2, "b c")])
    fit_ngram_model(docs, folder, order=2, bytes_per_shard=2)
    monkeypatch.setattr(storage, "mounted_path", lambda spark, path: None)
    model = NgramModel.load(spark, folder)
    assert_scores(docs, model, ReferenceModel(["a b a b c", "b c"], 2))
    plan = get_executed_plan(with_ngram_scores(docs, model))
    assert plan.count("by_slice(") == 1 and "Exchange" not in plan


def test_empty_model_assigns_probability_one_to_unknown_word(spark, no_docs):
    model = fit_ngram_model(no_docs, order=2)
    assert_scores(
        documents(spark, [(1, "a b"), (2, None)]), model, ReferenceModel([], 2)
    )
    assert with_ngram_scores(no_docs, model).collect() == []


@pytest.mark.parametrize("power", [1, 8])
@pytest.mark.parametrize("size", [1, 2, 20, 5_000])
def test_interpolation_search_finds_all_hashes_despite_skew(size, power):
    samples = np.random.default_rng(size).random(size) ** power
    stored = np.unique((samples * 2**64).astype(np.uint64))
    extremes = np.array([0, 2**64 - 1], np.uint64)
    queries = np.unique(np.concatenate([stored, stored + np.uint64(1), extremes]))
    indices = hash_arrays._interpolation_search(stored, queries)
    assert (stored[indices] == queries).tolist() == np.isin(queries, stored).tolist()
