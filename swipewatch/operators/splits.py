"""Train/test splits and class weights.

Random values are derived from a hash of each row's content, so they are deterministic across runs
and task retries, regardless of row order or partitioning.
"""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    rand,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from swipewatch.operators.features import RISK_LABEL, filter_labelled
from swipewatch.operators.ordering import with_positions
from swipewatch.operators.skew import get_shuffle_partitions
from swipewatch.sources.storage import checkpoint_reliably

SEED = 42
FOLDS = 3

# Chunk size for spreading the expansion of one row's duplicates across tasks.
COPIES_PER_TASK = 10_000


def with_row_seeds(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``seed``, a pseudorandom long. Duplicate rows get different seeds."""
    row_hash = xxhash64(lit(seed), *rows.columns, "_copy")
    return _with_duplicate_index(rows).withColumn("seed", row_hash).drop("_copy")


def with_random_split(
    rows: DataFrame, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'test' with probability ``test_share``, otherwise 'train'.

    Duplicate rows are assigned independently.
    """
    split = _assign_split(col("seed") / 2.0**64 + 0.5, test_share)
    return with_row_seeds(rows, seed).withColumn("split", split).drop("seed")


def checkpoint_random_split(
    rows: DataFrame, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Like :func:`with_random_split` but shuffle-free, for rows that need a checkpoint anyway.

    The assignment depends on row order, so the checkpoint is required to keep it stable.
    """
    return checkpoint_reliably(
        rows.withColumn("split", _assign_split(rand(seed), test_share))
    )


def with_stratified_split(
    rows: DataFrame,
    label: str = RISK_LABEL,
    test_one_in: int = 5,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Order each label's rows randomly and assign ``split`` and ``fold`` round-robin.

    One row in ``test_one_in``, rounded to nearest, goes to the test set and has no fold. Within a
    label, training folds differ in size by at most 1. Unlabelled rows are dropped.
    """
    # Offsetting by half a cycle rounds the number of test rows to nearest instead of down.
    offset_position = col("position") + test_one_in // 2
    is_test = offset_position % test_one_in == 0
    train_position = col("position") - floor(offset_position / test_one_in)
    return _with_random_position(rows, label, seed).select(
        *rows.columns,
        when(is_test, "test").otherwise("train").alias("split"),
        when(~is_test, (train_position - 1) % folds).cast("int").alias("fold"),
    )


def with_stratified_folds(
    rows: DataFrame, label: str = RISK_LABEL, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a random ``fold`` to the labelled rows; within a label, sizes differ by at most 1."""
    fold = ((col("position") - 1) % folds).cast("int")
    return _with_random_position(rows, label, seed).select(
        *rows.columns, fold.alias("fold")
    )


def get_lookback_start_date(
    rows: DataFrame, date_col: Column, days: int = 7
) -> date | None:
    """Return the start of the ``days``-day period ending on the latest date; None if no dates."""
    latest_date = rows.agg(F.max(date_col)).first()[0]
    return latest_date and latest_date - timedelta(days=days - 1)


def compute_class_weights(rows: DataFrame, label: str = RISK_LABEL) -> DataFrame:
    """Return the row count, row share and class-balancing weight for each label."""
    counts = (
        filter_labelled(rows, label).groupBy(label).agg(count("*").alias("row_count"))
    )
    # An unpartitioned window is safe here because there are only two labels.
    row_count = col("row_count")
    global_window = Window.partitionBy()
    negatives = F.sum(row_count * (1 - col(label))).over(global_window)
    return counts.withColumns(
        {
            "row_share": row_count / F.sum(row_count).over(global_window),
            "class_weight": when(col(label) == 1, negatives / row_count).otherwise(1.0),
        }
    )


class ClassCounts(NamedTuple):
    """Row counts for the negative and positive classes."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, rows: DataFrame, label: str = RISK_LABEL) -> ClassCounts:
        """Count the labelled rows in each class."""
        counts = dict(filter_labelled(rows, label).groupBy(label).count().collect())
        return cls(counts.get(0, 0), counts.get(1, 0))

    def require_positives(self) -> None:
        """Raise a ``ValueError`` if there is no positive row."""
        if not self.positives:
            raise ValueError("Cannot weigh the classes: there is no positive row")

    def positive_weight(self) -> float:
        """Return the negative-to-positive ratio; raise ``ValueError`` if there are no positives."""
        self.require_positives()
        return self.negatives / self.positives


def _assign_split(random_value: Column, test_share: float) -> Column:
    return when(random_value < test_share, "test").otherwise("train")


def _with_random_position(rows: DataFrame, label: str, seed: int) -> DataFrame:
    """Return the labelled rows with a random ``position`` within their label."""
    # Duplicates share a hash and are interchangeable; the source partition id lets range
    # partitioning split them up.
    hashed = filter_labelled(rows, label).withColumns(
        {"_draw": xxhash64(lit(seed), *rows.columns), "_origin": spark_partition_id()}
    )
    return with_positions(hashed, [label], ["_draw", *rows.columns, "_origin"])


def _with_duplicate_index(rows: DataFrame) -> DataFrame:
    """Number duplicate rows in ``_copy`` by counting each distinct row and exploding it again."""
    counts = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    num_copies = col("_copies")
    chunk_start = col("_first")
    small_groups = counts.filter(num_copies <= COPIES_PER_TASK).withColumn(
        "_first", lit(1).cast("long")
    )
    large_groups = (
        counts.filter(num_copies > COPIES_PER_TASK).withColumn(
            "_first", explode(sequence(lit(1), num_copies, lit(COPIES_PER_TASK)))
        )
        # Without an explicit partition count, AQE would coalesce these few rows into one partition.
        .repartition(get_shuffle_partitions(rows), *rows.columns, "_first")
    )
    indices = sequence(
        chunk_start, least(num_copies, chunk_start + COPIES_PER_TASK - 1)
    )
    return small_groups.unionByName(large_groups).select(
        *rows.columns, explode(indices).alias("_copy")
    )
