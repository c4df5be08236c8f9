"""Language identification with a GRU that classifies every byte of a text.

Texts are split into consecutive windows for both training and inference. This covers every byte
and allows thousands of windows to be processed in parallel, regardless of the longest text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    explode,
    lit,
    row_number,
)

from swipewatch.llm.gru import PAD, ByteGru, train_gru
from swipewatch.llm.labelled import oversampled_fraction, draw
from swipewatch.llm.text import TextParts, raw_bytes, make_text_udf, text_or_empty

UNDETERMINED = "und"
WINDOW_BYTES = 64
MAX_LANGUAGES = 1_000

# Sized so that a batch's hidden states fit in the CPU cache.
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained GRU and its language labels; ``None`` and empty if there was no training data."""

    languages: tuple[str, ...]
    network: ByteGru | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over its bytes."""
        windows = byte_windows(texts)
        matrix = _window_matrix(windows.values)
        pooled = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(matrix), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            window_sums = self.network.label_positions(matrix[batch]).sum(
                axis=0, dtype=np.float64
            )
            np.add.at(pooled, windows.owners[batch], window_sums.T)
        return pooled / pooled.sum(axis=1, keepdims=True).clip(min=1e-9)


def fit_language_classifier(
    docs: DataFrame,
    max_examples: int = 8_000,
    windows_per_example: int = 12,
    hidden_units: int = 16,
    steps: int = 400,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageClassifier:
    """Train on at most ``max_examples`` texts, balanced across languages where possible.

    Each text contributes at most ``windows_per_example`` evenly spaced windows. Rows with a null
    language or no letters are skipped, and texts are deduplicated.
    """
    labelled = docs.select(
        col(lang_col).alias("lang"), text_or_empty(text_col).alias("text")
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > min(MAX_LANGUAGES, max_examples):
        raise ValueError(f"{lang_col} has more values than can be learned")
    if not counts:
        return LanguageClassifier((), None)

    quota = max_examples // len(counts)
    fractions = [
        lit(value)
        for lang, size in counts
        for value in (lang, oversampled_fraction(quota, size))
    ]
    windows_udf = make_text_udf(
        partial(_sample_windows, windows_per_example), "array<binary>"
    )
    table = (
        labelled.filter(draw("text") < create_map(*fractions)[col("lang")])
        .select(
            "lang", draw("text").alias("draw"), windows_udf("text").alias("windows")
        )
        .dropDuplicates(["lang", "draw"])
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= quota)
        .select("lang", explode("windows").alias("window"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("window", "ascending")])
    )
    if not table.num_rows:
        return LanguageClassifier((), None)
    labels = table["lang"].combine_chunks().dictionary_encode()
    windows = _window_matrix(table["window"].combine_chunks())
    network = train_gru(windows, labels.indices.to_numpy(), hidden_units, steps)
    return LanguageClassifier(tuple(labels.dictionary.to_pylist()), network)


def with_language(
    docs: DataFrame, model: LanguageClassifier, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its pooled probability ``score`` to every row, without a shuffle.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model
    is untrained. Ties go to the language that sorts first. Duplicate rows get the same prediction,
    existing output columns are overwritten, and empty input yields an empty result.
    """
    if model.network is None:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    def predict_language(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(texts)
        has_letters = pc.match_substring_regex(texts, r"\pL")
        top_languages = pa.array(model.languages).take(probabilities.argmax(axis=1))
        return pc.make_struct(
            pc.if_else(has_letters, top_languages, UNDETERMINED),
            pc.if_else(has_letters, probabilities.max(axis=1), 0.0),
            field_names=["lang_pred", "score"],
        )

    prediction = make_text_udf(
        predict_language, "struct<lang_pred: string, score: double>"
    )(text_col)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def byte_windows(texts: pa.Array) -> TextParts:
    """Split lowercased texts into fixed-size UTF-8 byte windows, padding each text's last one."""
    encoded = pc.utf8_lower(texts).cast(pa.binary())
    pad_lengths = -pc.binary_length(encoded).to_numpy() % WINDOW_BYTES
    padding = pc.binary_repeat(bytes([PAD]), pad_lengths)
    data, bounds = raw_bytes(pc.binary_join_element_wise(encoded, padding, b""))
    window_type = pa.binary(WINDOW_BYTES)
    buffers = [None, pa.py_buffer(data)]
    windows = pa.Array.from_buffers(window_type, len(data) // WINDOW_BYTES, buffers)
    return TextParts(windows, bounds // WINDOW_BYTES)


def _window_matrix(windows: pa.Array) -> np.ndarray:
    return raw_bytes(windows)[0].reshape(-1, WINDOW_BYTES)


def _sample_windows(most: int, texts: pa.Array) -> pa.Array:
    """Sample up to ``most`` evenly spaced windows from each text."""
    windows = byte_windows(texts)
    positions = np.arange(len(windows.owners)) - windows.bounds[windows.owners]
    is_sampled = positions * most % windows.counts[windows.owners] < most
    offsets = np.flatnonzero(is_sampled).searchsorted(windows.bounds).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, windows.values.filter(is_sampled).cast(pa.binary())
    )
