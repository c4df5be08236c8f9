"""Tests that train/test splits keep all rows, meet target ratios and ignore input partitioning."""

from collections import Counter
from math import sqrt

import pytest

from swipewatch.operators import splits
from swipewatch.operators.quality import REQUIRED_FIELDS
from swipewatch.queries.ingestion import surrogate_row_index
from swipewatch.queries.preparation import random_split, stratified_split_folds
from swipewatch.sources.tables import read_table
from tests.support import read_table_rows, collect_sorted


def read_table_columns(data_dir, table_name, columns):
    return [
        tuple(row[column] for column in columns)
        for row in read_table_rows(data_dir, table_name)
    ]


def assert_test_fraction_near_20_percent(assignments):
    assert (
        abs(assignments.count("test") - 0.2 * len(assignments))
        <= 2 * sqrt(len(assignments)) + 1
    )
    assert set(assignments) <= {"train", "test"}


def assert_folds_are_balanced(assignments):
    counts = Counter(assignments)
    fold_sizes = [counts["train", fold] for fold in range(splits.FOLDS)]
    assert counts["test", None] == round(len(assignments) / 5)
    assert counts["test", None] + sum(fold_sizes) == len(assignments)
    assert max(fold_sizes) - min(fold_sizes) <= 1


def test_random_split_preserves_all_complete_payments(spark, any_dir):
    rows = random_split(spark, any_dir).collect()
    payments = read_table_columns(any_dir, "card_transactions", REQUIRED_FIELDS)
    assert Counter(row[:4] for row in rows) == Counter(
        row for row in payments if None not in row
    )
    assert_test_fraction_near_20_percent([row.split for row in rows])
    for day in {row.timestamp_ts.date() for row in rows}:
        assert_test_fraction_near_20_percent(
            [r.split for r in rows if r.timestamp_ts.date() == day]
        )


def test_duplicates_are_preserved_split_independently_and_spread_across_partitions(
    spark,
):
    size = 20 * splits.COPIES_PER_TASK + 7
    split_df = splits.with_random_split(spark.range(size).selectExpr("'same' AS name"))
    columns = (
        split_df.selectExpr("split", "spark_partition_id() AS task")
        .toArrow()
        .to_pydict()
    )
    assert len(columns["split"]) == size
    assert_test_fraction_near_20_percent(columns["split"])
    assert max(Counter(columns["task"]).values()) < size / 2


def test_stratified_split_assigns_all_labelled_rows(strained, any_dir):
    rows = stratified_split_folds(strained, any_dir).collect()
    input_rows = read_table_columns(
        any_dir, "landed_features", ["transaction_id", "event_time", "is_fraudulent"]
    )
    assert Counter(row[:3] for row in rows) == Counter(
        row for row in input_rows if row[2] is not None
    )
    for label in (0, 1):
        assert_folds_are_balanced(
            [row[3:] for row in rows if row.is_fraudulent == label]
        )


def test_holdout_size_is_rounded_to_nearest_integer(spark):
    df = spark.range(1, 14).selectExpr(
        "id AS label", "explode(sequence(1, id)) AS number"
    )
    rows = splits.with_stratified_split(df, "label").collect()
    for size in range(1, 14):
        assert_folds_are_balanced(
            [(row.split, row.fold) for row in rows if row.label == size]
        )


@pytest.mark.parametrize(
    "draw", [splits.with_random_split, splits.with_stratified_split]
)
def test_split_depends_on_seed_but_not_partitioning(strained, awkward_dir, draw):
    df = read_table(strained, awkward_dir, "landed_features").select(
        "amount", "is_fraudulent"
    )
    baseline = collect_sorted(draw(df))
    assert collect_sorted(draw(df.repartition(5))) == baseline
    assert collect_sorted(draw(df, seed=1)) != baseline


def test_positive_weight_requires_positive_rows(spark):
    assert splits.ClassCounts(negatives=9, positives=2).positive_weight() == 4.5
    with pytest.raises(ValueError, match="no positive row"):
        splits.ClassCounts.of(
            spark.range(3).selectExpr("0 AS is_fraudulent")
        ).positive_weight()


def test_surrogate_index_is_unique_and_stable_across_reads(strained, any_dir):
    indexed_df = surrogate_row_index(strained, any_dir)
    rows = collect_sorted(indexed_df)
    payments = read_table_columns(any_dir, "card_transactions", REQUIRED_FIELDS)
    assert Counter(row[1:] for row in rows) == Counter(payments)
    assert len({row[0] for row in rows if row[0] >= 0}) == len(payments)
    assert collect_sorted(indexed_df.repartition(3)) == rows
