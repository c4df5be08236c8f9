"""Tests for exact deduplication, checked against a dictionary-based reference implementation."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import length, spark_partition_id

from swipewatch.llm import exact_dedup
from tests.llm.support import documents, make_edge_case_rows
from tests.support import get_executed_plan, to_sorted_tuples, collect_sorted, work_done

parametrize_digest = pytest.mark.parametrize(
    "digest",
    [exact_dedup.sha256, lambda text: length(text) % 2],
    ids=["strong", "colliding"],
)


def expected_duplicate_groups():
    groups = defaultdict(list)
    for doc_id, text in make_edge_case_rows():
        groups[text or ""].append(doc_id)
    return {
        text: (max(set(ids) - {None}, default=None), len(ids))
        for text, ids in groups.items()
    }


@parametrize_digest
def test_assigns_duplicate_groups_regardless_of_hash_collisions(
    strained, odd_docs, digest
):
    groups = expected_duplicate_groups()
    rows = [(doc_id, *groups[text or ""]) for doc_id, text in make_edge_case_rows()]
    expected = [
        (doc_id, keep_id, size, doc_id == keep_id) for doc_id, keep_id, size in rows
    ]
    actual_df = exact_dedup.find_duplicate_groups(odd_docs, digest=digest)
    assert collect_sorted(actual_df.drop("digest")) == to_sorted_tuples(expected)


@parametrize_digest
def test_keeps_one_row_per_text_and_preserves_schema(odd_docs, digest):
    deduped_df = exact_dedup.drop_exact_duplicates(odd_docs, digest=digest)
    assert deduped_df.dtypes == odd_docs.dtypes
    expected = [
        (keep_id, text) for text, (keep_id, _) in expected_duplicate_groups().items()
    ]
    assert collect_sorted(deduped_df, "doc_id", "text") == to_sorted_tuples(expected)


def test_does_not_mix_column_values_across_duplicates(spark):
    rows = [
        (1, "", "en", "a"),
        (2, None, None, "b"),
        (3, "x", "de", None),
        (0, "x", "fr", "c"),
    ]
    deduped_df = exact_dedup.drop_exact_duplicates(documents(spark, rows))
    assert collect_sorted(deduped_df.drop("n_chars")) == rows[1:3]


def test_heavily_duplicated_text_is_partially_aggregated_before_shuffle(strained):
    docs = strained.range(0, 60_000, 1, 6).selectExpr(
        "id AS doc_id", "string(id % 2) AS text"
    )
    with work_done(strained) as metrics:
        plan = get_executed_plan(exact_dedup.drop_exact_duplicates(docs, salts=3))
    assert metrics["rows_shuffled"] <= 2 * (6 + 3)
    groups = exact_dedup.find_duplicate_groups(docs, salts=3)
    assert not any(
        keyword in plan + get_executed_plan(groups)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    counts = (
        groups.groupBy(spark_partition_id(), "keep_id", "group_size").count().collect()
    )
    assert {row[1:3] for row in counts} == {(59_998, 30_000), (59_999, 30_000)}
    assert max(row["count"] for row in counts) < 6_000


def test_empty_input_returns_no_rows(no_docs):
    assert exact_dedup.find_duplicate_groups(no_docs).collect() == []
    assert exact_dedup.drop_exact_duplicates(no_docs).collect() == []
