"""Test held-out accuracy of the additive model and quality classifier. Low-quality text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from swipewatch.llm import quality
from swipewatch.llm.additive import AdditiveParams, fit_additive
from swipewatch.llm.labelled import sample_labelled_examples
from swipewatch.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_edge_case_rows, prose
from tests.support import get_executed_plan, collect_sorted

TEXT_CORRUPTIONS = [
    lambda words: " ".join(word.upper() + "!!" for word in words),
    lambda words: " ".join(words[:3] * len(words)),
    lambda words: " ~~ ".join(words),
]


def corpus(seed, size):
    """Yield (doc_id, text, label) rows with every fourth text corrupted."""
    rng = random.Random(seed)
    for doc_id in range(size):
        text = prose(rng, rng.randint(20, 300))
        is_clean = doc_id % 4 > 0
        yield doc_id, (
            text if is_clean else rng.choice(TEXT_CORRUPTIONS)(text.split())
        ), int(is_clean)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rows = list(corpus(1, 400))
    docs = documents(spark, [row[:2] for row in rows])
    return quality.fit_quality_model(docs, labels(spark, [row[::2] for row in rows]))


def test_pairwise_term_learns_xor_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (4_000, 4))
    targets = (features[:, 1] > 0.2) ^ (features[:, 3] > -0.2)

    def fit_and_evaluate(num_pairs):
        model = fit_additive(
            features[:3_000], targets[:3_000], AdditiveParams(10, 60, num_pairs)
        )
        return model, np.mean(
            (model.probabilities(features[3_000:]) >= 0.5) == targets[3_000:]
        )

    (_, baseline_accuracy), (model, pairwise_accuracy) = fit_and_evaluate(
        0
    ), fit_and_evaluate(1)
    assert baseline_accuracy < 0.8 and pairwise_accuracy > 0.93
    assert [term.columns for term in model.terms] == [(0,), (1,), (2,), (3,), (1, 3)]


def test_drops_only_low_quality_unseen_texts_in_one_pass(spark, model):
    rows = list(corpus(2, 200))
    filtered_df = quality.drop_low_quality(
        documents(spark, [row[:2] for row in rows]), model
    )
    assert collect_sorted(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, _, label in rows if label
    ]
    assert get_executed_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(filtered_df)


def test_scoring_and_filtering_agree_on_edge_cases(odd_docs, no_docs, model):
    scored_df = quality.with_quality(odd_docs, model)
    scores = [score for (score,) in collect_sorted(scored_df, "score")]
    assert (
        len(scores) == len(make_edge_case_rows())
        and 0 <= min(scores) <= max(scores) <= 1
    )
    filtered_df = quality.drop_low_quality(odd_docs, model)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert collect_sorted(filtered_df, "doc_id", "text") == collect_sorted(
        scored_df.filter("predicted = 1"), "doc_id", "text"
    )
    assert quality.with_quality(no_docs, model).collect() == []


def test_accepts_all_documents_without_training_data(spark, odd_docs, no_docs):
    empty_model = quality.fit_quality_model(no_docs, labels(spark, []))
    assert set(
        collect_sorted(
            quality.with_quality(odd_docs, empty_model), "score", "predicted"
        )
    ) == {(0.5, 1)}


def test_features_match_expected_values_regardless_of_batching():
    texts = [
        "go go",
        "go go go go\n42 Ab\n\n42 Ab",
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    batch_features = quality.extract_text_features(pa.array(texts))
    assert batch_features.tolist() == [
        quality.extract_text_features(pa.array([t]))[0].tolist() for t in texts
    ]
    expected = {
        "words": 8,
        "capital_share": 2 / 24,
        "letterless_word_share": 2 / 8,
        "distinct_word_share": 3 / 8,
        "top_word_share": 4 / 8,
        "doubled_word_share": 3 / 8,
        "repeated_trigram_share": 1 / 6,
        "repeated_line_share": 1 / 3,
    }
    assert dict(zip(quality.FEATURES, batch_features[1])).items() >= expected.items()


def test_duplicate_and_conflicting_labels_yield_one_example(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, "b"), (4, None), (5, "c"), (None, "d")]
    label_rows = [
        (1, 0),
        (1, 0),
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 0),
        (5, None),
        (5, 7),
        (None, 1),
        (9, 1),
    ]
    examples = sample_labelled_examples(
        documents(spark, rows), labels(spark, label_rows), "quality", 100
    )
    assert collect_sorted(examples) == [("", 0), ("a", 0), ("b", 1)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(5_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "1 AS quality"
    )
    first, second = (
        collect_sorted(sample_labelled_examples(df, df, "quality", 50))
        for df in (docs, docs.repartition(3))
    )
    assert len(first) == 50 and first == second
