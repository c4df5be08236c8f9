"""Toxicity scoring with boosted trees over dense features, calibrated by isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from swipewatch.llm.characters import CharClass, count_char_classes, safe_ratio
from swipewatch.llm.labelled import sample_labelled_examples
from swipewatch.llm.lexicon import (
    INSULTS,
    SECOND_PERSON,
    Lexicon,
    NormalizedWords,
    fit_lexicon,
)
from swipewatch.llm.text import TextParts, matrix_to_list_array, make_text_udf
from swipewatch.sources.storage import checkpoint_reliably
from swipewatch.sources.tables import create_small_df

THRESHOLD = 0.5

# Examples are split into folds. The first folds are held out from tree training for calibration.
FOLDS = 10
CALIBRATION_FOLDS = 2

# Minimum strengths for a learned term to count as a weak, moderate or strong toxicity signal.
TIERS = (0.2, 0.45, 0.7)

# A toxic term within this many words of a second-person pronoun is considered targeted.
NEAR_WORDS = 4

_EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Only ``base_score`` is set unless training saw both classes."""

    base_score: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 30_000,
    max_terms: int = 50_000,
    trees: int = 25,
    depth: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents; see ``sample_labelled_examples``.

    Spark builds a lexicon of at most ``max_terms`` words and stems, and Spark ML fits the trees and
    the calibration. If there are no toxic examples, every text scores 0.
    """
    examples = sample_labelled_examples(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    examples = checkpoint_reliably(
        examples.withColumn("fold", pmod(xxhash64("text"), lit(FOLDS)))
    )
    is_train = col("fold") >= CALIBRATION_FOLDS
    label = col("label")
    num_examples, num_toxic, train_labels = examples.agg(
        count("*"), count_if(label == 1), collect_set(when(is_train, label))
    ).first()
    base_score = num_toxic / (num_examples + 1)
    if len(train_labels) < 2:
        return ToxicityModel(base_score)

    lexicon = fit_lexicon(examples, FOLDS, base_score, TIERS[0], max_terms)
    sort_key = xxhash64("text").alias("order")
    features_df = examples.select(
        sort_key, "label", "fold", _feature_vector(lexicon, "text", col("fold"))
    )
    # Use few partitions and a fixed row order so that ties between splits break deterministically.
    num_partitions = 1 + num_examples // _EXAMPLES_PER_TASK
    features_df = checkpoint_reliably(
        features_df.repartition(num_partitions).sortWithinPartitions("order")
    )

    # Subsample features per split so the trees do not all rely on this sample's strongest feature.
    booster = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, maxBins=256, seed=1
    )
    gbt_model = booster.setFeatureSubsetStrategy("0.5").fit(
        features_df.filter(is_train)
    )
    calibration = _calibrate(gbt_model.transform(features_df.filter(~is_train)))
    return ToxicityModel(base_score, lexicon, gbt_model, calibration)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 for toxic) to every row, without a shuffle.

    The score depends only on the full text, with null treated as empty, so duplicate rows get the
    same score. Existing columns with these names are replaced. Empty input returns an empty result.
    """
    if model.trees is None:
        scored = docs.withColumn("score", lit(model.base_score))
    else:
        features = _feature_vector(model.lexicon, text_col, lit(FOLDS))
        predictions = model.trees.transform(
            docs.select(struct("*").alias("row"), features)
        )
        with_score = col("row").withField("score", col("score")).alias("row")
        scored = (
            model.calibration.transform(predictions).select(with_score).select("row.*")
        )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def extract_text_features(
    lexicon: Lexicon, texts: pa.Array, folds: np.ndarray
) -> dict[str, np.ndarray]:
    """Return per-text features keyed by name, using out-of-fold lexicon strengths."""
    words = TextParts.words(texts)
    normalized = NormalizedWords.of(words.distinct)

    def match_terms(terms: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(normalized.plain, value_set=pa.array(terms)))[
            words.codes
        ]

    def density(mask: np.ndarray) -> np.ndarray:
        return safe_ratio(words.how_many(mask), words.counts)

    is_signal = match_terms(INSULTS)
    is_second_person = match_terms(SECOND_PERSON)
    features = {"words": words.counts, "insult_density": density(is_signal)}
    for name, terms in (("word", normalized.plain), ("stem", normalized.stems)):
        strength = lexicon.strengths[
            lexicon.rows(terms)[words.codes], folds[words.owners]
        ]
        for tier in TIERS:
            features[f"{name}_density_{tier}"] = density(strength >= tier)
        strength[strength < TIERS[0]] = 0
        match_positions = np.flatnonzero(strength)
        features[f"{name}_peak"] = _max_per_text(
            words, match_positions, strength[match_positions]
        )
        features[f"{name}_evidence"] = words.total(strength**2)
        is_signal |= strength >= TIERS[1]

    signal_positions = np.flatnonzero(is_signal)
    distances = _nearest_target_distances(
        words, signal_positions, np.flatnonzero(is_second_person)
    )
    targeted_counts = np.diff(
        signal_positions[distances <= NEAR_WORDS].searchsorted(words.bounds)
    )
    char_counts = count_char_classes(texts)
    word_char_counts = count_char_classes(words.distinct)
    num_upper = word_char_counts[:, CharClass.CAPITAL]
    num_lower = word_char_counts[:, CharClass.LETTER]
    num_letters = char_counts[:, CharClass.CAPITAL] + char_counts[:, CharClass.LETTER]
    num_chars = char_counts.sum(axis=1)
    return features | {
        "sign_density": density(is_signal),
        "second_person_density": density(is_second_person),
        "second_person_closeness": _max_per_text(
            words, signal_positions, 1 / (1 + distances)
        ),
        "aimed_sign_density": safe_ratio(targeted_counts, words.counts),
        "capital_rate": safe_ratio(char_counts[:, CharClass.CAPITAL], num_letters),
        "shouted_word_rate": density(((num_upper > 1) & (num_lower == 0))[words.codes]),
        "outcry_rate": safe_ratio(char_counts[:, CharClass.OUTCRY], num_chars),
        "symbol_rate": safe_ratio(
            char_counts[:, CharClass.SYMBOL] + char_counts[:, CharClass.PUNCTUATION],
            num_chars,
        ),
        "obfuscation_rate": density(
            (normalized.disguised & (num_upper + num_lower > 1))[words.codes]
        ),
    }


def _feature_vector(lexicon: Lexicon, text_col: str, fold: Column) -> Column:
    features_udf = make_text_udf(partial(_feature_rows, lexicon), "array<double>")
    return array_to_vector(features_udf(text_col, fold)).alias("features")


def _feature_rows(lexicon: Lexicon, texts: pa.Array, folds: pa.Array) -> pa.Array:
    features = extract_text_features(lexicon, texts, folds.to_numpy())
    return matrix_to_list_array(np.column_stack(list(features.values())))


def _calibrate(predictions: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression from predicted probabilities to observed toxicity rates."""
    # An anchor point at each end keeps the calibration sensible where examples are sparse.
    anchors = create_small_df(
        predictions.sparkSession,
        [([1, 0], 0), ([0, 1], 1)],
        "probability array<double>, label int",
    ).withColumn("probability", array_to_vector(col("probability")))
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return isotonic.fit(predictions.select(*anchors.columns).unionByName(anchors))


def _max_per_text(
    words: TextParts, positions: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return each text's maximum of the values at the given word positions, or 0 if it has none."""
    maxima = np.zeros(len(words.counts), values.dtype)
    np.maximum.at(maxima, words.owners[positions], values)
    return maxima


def _nearest_target_distances(
    words: TextParts, positions: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each position's word distance to the nearest target in its text, or inf if none."""
    distances = np.full(len(positions), np.inf)
    if len(targets):
        next_indices = targets.searchsorted(positions)
        for neighbor_indices in (next_indices - 1, next_indices):
            target = targets.take(neighbor_indices, mode="clip")
            same_text = words.owners[target] == words.owners[positions]
            np.minimum(
                distances, np.abs(target - positions), out=distances, where=same_text
            )
    return distances
