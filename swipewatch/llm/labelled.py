"""Deterministic, size-limited sampling of training data for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from swipewatch.llm.text import text_or_empty


def in_fold(id_col: str, num_folds: int, fold: int) -> Column:
    """Check if the ID string's CRC-32 modulo ``num_folds`` equals ``fold``; false for a null ID."""
    return (crc32(col(id_col).cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def draw(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is the same on every executor."""
    return shiftrightunsigned(xxhash64(lit("draw"), *columns), 11) / float(1 << 53)


def oversampled_fraction(sample_size: int, total_rows: int) -> float:
    """Return a :func:`draw` threshold that almost surely keeps a bit over ``sample_size`` rows."""
    return (1.1 * sample_size + 500) / max(total_rows, 1)


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the full ``text`` and the ``label`` of at most ``max_examples`` labelled documents.

    Labels other than 0 and 1, and those with a null ID, are ignored. Examples are deduplicated by
    ID and by text, taking the majority label, or 1 on a tie. The labels are sampled first and then
    broadcast, so only the sampled texts are shuffled.
    """
    label = col(label_col).try_cast("double").alias("label")
    valid_labels = labels.select(col(id_col).alias("id"), label)
    valid_labels = valid_labels.filter(col("id").isNotNull() & col("label").isin(0, 1))
    majority_label = F.round(avg("label")).cast("int").alias("label")
    num_ids = valid_labels.agg(approx_count_distinct("id")).first()[0]
    sampled_labels = (
        valid_labels.filter(
            draw("id") < oversampled_fraction(2 * max_examples, num_ids)
        )
        .groupBy("id")
        .agg(majority_label)
        .orderBy(draw("id"), "id")
        .limit(max_examples)
    )
    return (
        docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
        .join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(majority_label)
    )
