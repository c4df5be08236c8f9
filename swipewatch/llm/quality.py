"""Text quality classification with an additive model over document-level features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from swipewatch.llm.additive import AdditiveModel, AdditiveParams, fit_additive
from swipewatch.llm.characters import CharClass, count_char_classes, safe_ratio
from swipewatch.llm.hashing import chain_hashes
from swipewatch.llm.labelled import sample_labelled_examples
from swipewatch.llm.text import (
    TextParts,
    matrix_to_list_array,
    list_array_to_matrix,
    make_text_udf,
)

THRESHOLD = 0.5

FEATURES = (
    *(f"{char_class.name.lower()}_share" for char_class in CharClass),
    "characters",
    "words",
    "word_length",
    "words_per_line",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 30_000,
    params: AdditiveParams = AdditiveParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> AdditiveModel:
    """Train on at most ``max_examples`` labelled documents; see ``sample_labelled_examples``.

    Features are extracted on the executors, and the model is fitted to one row of :data:`FEATURES`
    per example. With no examples, every text scores 0.5 so that nothing is filtered out.
    """
    examples = sample_labelled_examples(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    features_udf = make_text_udf(
        lambda texts: matrix_to_list_array(extract_text_features(texts)),
        "array<double>",
    )
    train_df = examples.select(
        xxhash64("text").alias("order"), features_udf("text").alias("x"), "label"
    )
    table = train_df.toArrow().sort_by("order")
    return fit_additive(
        list_array_to_matrix(table["x"], len(FEATURES)),
        table["label"].to_numpy(),
        params,
    )


def quality_score(model: AdditiveModel, text: Column | str) -> Column:
    """Return the probability that the full text is high quality. Null is treated as empty."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return make_text_udf(score, "double")(text)


def with_quality(
    docs: DataFrame, model: AdditiveModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 for high quality) to every row, without a shuffle.

    The score depends only on the text, so duplicate rows get the same score. Existing output
    columns are overwritten, and empty input yields an empty result.
    """
    scored = docs.withColumn("score", quality_score(model, text_col))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, text_col: str = "text"
) -> DataFrame:
    """Keep the rows that :func:`with_quality` classifies as high quality, preserving the schema."""
    return docs.filter(quality_score(model, text_col) >= THRESHOLD)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text, all zeros for an empty text."""
    class_counts = count_char_classes(texts)
    words = TextParts.words(texts)
    lines = TextParts.lines(texts)
    char_counts = class_counts.sum(axis=1)
    word_class_counts = count_char_classes(words.distinct)
    letter_counts = (
        word_class_counts[:, CharClass.LETTER] + word_class_counts[:, CharClass.CAPITAL]
    )
    word_lengths = pc.utf8_length(words.distinct).to_numpy()

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return safe_ratio(words.how_many(mask[words.codes]), words.counts)

    text_ids = words.owners
    codes = words.codes.astype(np.uint64)
    distinct_words, top_word_counts = _distinct_and_top_counts(
        text_ids, codes, len(texts)
    )
    adjacent_repeats = words.how_many(
        (codes[:-1] == codes[1:]) & (text_ids[:-1] == text_ids[1:])
    )
    in_same_text = text_ids[:-2] == text_ids[2:]
    trigrams = chain_hashes(chain_hashes(codes[:-2], codes[1:-1]), codes[2:])
    distinct_trigrams, _ = _distinct_and_top_counts(
        text_ids[2:][in_same_text], trigrams[in_same_text], len(texts)
    )
    trigram_counts = np.maximum(words.counts - 2, 0)
    distinct_lines, _ = _distinct_and_top_counts(
        lines.owners, lines.codes.astype(np.uint64), len(texts)
    )

    features = {
        f"{char_class.name.lower()}_share": safe_ratio(
            class_counts[:, char_class], char_counts
        )
        for char_class in CharClass
    }
    features |= {
        "characters": char_counts,
        "words": words.counts,
        "word_length": safe_ratio(
            char_counts - class_counts[:, CharClass.SPACE], words.counts
        ),
        "words_per_line": safe_ratio(words.counts, lines.counts),
        "short_word_share": word_fraction((letter_counts > 0) & (word_lengths <= 3)),
        "long_word_share": word_fraction(word_lengths > 15),
        "letterless_word_share": word_fraction(letter_counts == 0),
        "distinct_word_share": safe_ratio(distinct_words, words.counts),
        "top_word_share": safe_ratio(top_word_counts, words.counts),
        "doubled_word_share": safe_ratio(adjacent_repeats, words.counts),
        "repeated_trigram_share": safe_ratio(
            trigram_counts - distinct_trigrams, trigram_counts
        ),
        "repeated_line_share": safe_ratio(lines.counts - distinct_lines, lines.counts),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _distinct_and_top_counts(
    text_ids: np.ndarray, items: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct item count and the frequency of its most common item."""
    id_bits = np.uint64(num_texts.bit_length())
    pairs, counts = np.unique(
        items << id_bits | text_ids.astype(np.uint64), return_counts=True
    )
    pair_text_ids = (pairs ^ (pairs >> id_bits << id_bits)).astype(np.intp)
    top_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_counts, pair_text_ids, counts)
    return np.bincount(pair_text_ids, minlength=num_texts), top_counts
