"""Test toxicity model accuracy on held-out data. All texts and insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from swipewatch.llm import toxicity
from swipewatch.llm.lexicon import Lexicon, NormalizedWords
from swipewatch.sources.tables import create_small_df
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support import get_executed_plan, collect_sorted

INVENTED_INSULTS = ["zorgle", "blivet", "quaxor", "grubnik"]
EMPTY_LEXICON = Lexicon(pa.array([], pa.string()), np.zeros((1, 1), np.float32))


def insulted(draw, words, insults=INVENTED_INSULTS):
    tokens = prose(draw, words).split()
    for _ in range(2 + words // 100):
        tokens.insert(draw.randrange(len(tokens) + 1), draw.choice(insults))
    return " ".join(tokens)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    label_rows = [(n, int(n % 5 == 0)) for n in range(600)]
    rows = [
        (n, (insulted if label else prose)(rng, rng.randint(5, 400)))
        for n, label in label_rows
    ]
    return toxicity.fit_toxicity_model(
        documents(spark, rows), labels(spark, label_rows), trees=6
    )


def test_classifies_unseen_texts_including_long_and_obfuscated(spark, model):
    rng = random.Random(2)
    clean = [prose(rng, word_count) for word_count in range(3, 600, 10)] + [
        prose(rng, 20_000)
    ]
    toxic = [insulted(rng, word_count) for word_count in range(3, 600, 10)]
    toxic += [
        insulted(rng, 50, [obfuscated])
        for obfuscated in ("Z0RGL3", "b.l.i.v.e.t", "quaaaaxor!")
    ]
    toxic += [prose(rng, 20_000) + " zorgle blivet" * 100]
    scored_df = toxicity.with_toxicity(
        documents(spark, list(enumerate(clean + toxic))), model
    )
    assert "Exchange" not in get_executed_plan(scored_df)
    predicted = [row[1] for row in collect_sorted(scored_df, "doc_id", "predicted")]
    assert predicted == [0] * len(clean) + [1] * len(toxic)


def test_lexicon_learns_insults_and_calibration_is_monotonic(model):
    strong_terms = model.lexicon.terms.filter(
        model.lexicon.strengths[:-1, -1] >= toxicity.TIERS[-1]
    )
    assert {term for term in strong_terms.to_pylist() if "*" not in term} == set(
        INVENTED_INSULTS
    )
    probabilities = model.calibration.predictions.toArray()
    assert (probabilities[0], probabilities[-1]) == (0, 1) and (
        np.diff(probabilities) >= 0
    ).all()


def test_scores_edge_case_rows_and_preserves_other_columns(odd_docs, no_docs, model):
    scored_df = toxicity.with_toxicity(odd_docs, model)
    assert scored_df.columns == odd_docs.columns
    rows = scored_df.select("score", "predicted", "features").collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        0 <= row.score < 0.5 and row[1:] == (0, {"name": "features"}) for row in rows
    )
    assert toxicity.with_toxicity(no_docs, model).collect() == []


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, None), (None, 1), (999, 1)]])
def test_scores_are_zero_without_toxic_training_examples(spark, odd_docs, marks):
    scored_df = toxicity.with_toxicity(
        odd_docs, toxicity.fit_toxicity_model(odd_docs, labels(spark, marks))
    )
    assert set(collect_sorted(scored_df, "score", "predicted")) == {(0.0, 0)}


def test_normalizes_obfuscated_words():
    normalized = NormalizedWords.of(
        pa.array(["(1D10T)", "i.d.i.o.t", "idiooot!", "Too", "oodles", "..."])
    )
    assert normalized.plain.to_pylist() == [
        "idiot",
        "idiot",
        "idiot",
        "too",
        "oodles",
        "",
    ]
    assert normalized.disguised.tolist() == [True] * 3 + [False] * 3


def test_text_features_match_hand_computed_values():
    texts = pa.array(["YOU are an 1d10t!", "idiot", "you", ""])
    features = toxicity.extract_text_features(EMPTY_LEXICON, texts, np.zeros(4, int))
    expected = {
        "insult_density": [1 / 4, 1, 0, 0],
        "second_person_density": [1 / 4, 0, 1, 0],
        "second_person_closeness": [1 / 4, 0, 0, 0],
        "aimed_sign_density": [1 / 4, 0, 0, 0],
        "capital_rate": [3 / 10, 0, 0, 0],
        "shouted_word_rate": [1 / 4, 0, 0, 0],
        "outcry_rate": [1 / 17, 0, 0, 0],
        "obfuscation_rate": [1 / 4, 0, 0, 0],
    }
    assert {name: features[name].tolist() for name in expected} == expected
