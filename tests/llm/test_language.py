"""Test the GRU language classifier with reference formulas, gradient checks and held-out data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from swipewatch.llm import language
from swipewatch.llm.gru import PAD, ByteGru
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support import get_executed_plan, collect_sorted

# The first two languages use the same letters, so only byte order distinguishes them.
SYLLABLES = {"ab": "ka lo mi tu", "ba": "ak ol im ut", "ж": "жа ло ми ту"}

WINDOWS = np.array([[97, 98, 99, 97, 100], [98, 97, 32, PAD, PAD]], np.uint8)


@pytest.fixture
def network():
    return ByteGru(
        *(w.astype(float) for w in ByteGru.initial(3, 4, np.random.default_rng(0)))
    )


def corpus(seed, size):
    rng = random.Random(seed)
    languages = list(SYLLABLES) * (size // 3)
    return [
        (n, prose(rng, rng.randint(8, 60), SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(900, None, "ab"), (901, "123", "digits"), (902, "kalo", None)]
    return language.fit_language_classifier(
        documents(spark, corpus(1, 150) + invalid_rows), steps=80
    )


def reference_gru_states(network, direction, symbols):
    state = np.zeros(4)
    for symbol in symbols:
        x = network.embeddings[:, 256 * direction + symbol]
        hidden_proj = state @ network.recurrent[:, direction]
        update, reset = 1 / (1 + np.exp(-2 * (x[:2] + hidden_proj[:2])))
        state = update * state + (1 - update) * np.tanh(x[2] + reset * hidden_proj[2])
        yield state


def test_position_probabilities_match_reference_and_ignore_padding(network):
    probs = network.label_positions(WINDOWS)
    for i, window in enumerate(WINDOWS):
        symbols = window[window != PAD].tolist()
        forward = np.array(list(reference_gru_states(network, 0, symbols)))
        backward = np.array(list(reference_gru_states(network, 1, symbols[::-1])))[::-1]
        exp_logits = np.exp(
            forward @ network.readout[0].T + backward @ network.readout[1].T
        )
        assert probs[: len(symbols), :, i] == pytest.approx(
            exp_logits / exp_logits.sum(1)[:, None]
        )
        assert not probs[len(symbols) :, :, i].any()


def test_gradients_match_finite_differences(network):
    labels = np.array([2, 0])
    rng = np.random.default_rng(1)
    _, gradients = network.gradients(WINDOWS, labels)
    for name, gradient in gradients._asdict().items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        if name == "embeddings":
            perturbation[:, PAD::256] = 0
        loss_plus, loss_minus = (
            network._replace(**{name: getattr(network, name) + step}).gradients(
                WINDOWS, labels
            )[0]
            for step in (perturbation, -perturbation)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_predicts_language_of_unseen_texts_in_one_pass(spark, model):
    assert model.languages == tuple(SYLLABLES)
    result_df = language.with_language(documents(spark, corpus(2, 90)), model)
    assert all(
        row.lang_pred == row.lang and 1 / 3 < row.score <= 1
        for row in result_df.collect()
    )
    assert get_executed_plan(result_df).count(
        "by_slice("
    ) == 1 and "Exchange" not in get_executed_plan(result_df)


def test_long_text_is_scored_without_truncation(model):
    rng = random.Random(3)
    text = (
        prose(rng, 10_000, SYLLABLES["ab"]) + " " + prose(rng, 30_000, SYLLABLES["ba"])
    )
    assert model.probabilities(pa.array([text]))[0] == pytest.approx(
        [0.25, 0.75, 0], abs=0.05
    )


def test_sampled_windows_are_capped_and_evenly_spaced():
    long_text = "".join(letter * language.WINDOW_BYTES for letter in "abcdefghi")
    windows = language._sample_windows(
        3, pa.array([long_text, "short", ""])
    ).to_pylist()
    assert [bytes(window[0] for window in doc_windows) for doc_windows in windows] == [
        b"adg",
        b"s",
        b"",
    ]


def test_texts_without_letters_are_undetermined(odd_docs, no_docs, model):
    rows = collect_sorted(
        language.with_language(odd_docs, model), "text", "lang_pred", "score"
    )
    assert len(rows) == len(make_edge_case_rows())
    for text, predicted, score in rows:
        if any(map(str.isalpha, text or "")):
            assert predicted in SYLLABLES and 0 < score <= 1
        else:
            assert (predicted, score) == ("und", 0)
    assert language.with_language(no_docs, model).collect() == []


@pytest.mark.parametrize("rows", [[], [(1, "text", None), (2, "12", "en")]])
def test_all_texts_are_undetermined_without_valid_training_data(spark, odd_docs, rows):
    result_df = language.with_language(
        odd_docs, language.fit_language_classifier(documents(spark, rows))
    )
    assert set(collect_sorted(result_df, "lang_pred", "score")) == {("und", 0)}
