"""Test sampling of labelled training examples for the classifiers."""

import pytest

from swipewatch.llm.labelled import sample_labelled_examples
from swipewatch.sources.tables import create_small_df
from tests.llm.support import documents
from tests.support import collect_sorted


@pytest.mark.parametrize(
    ("kind", "marks"),
    [
        ("double", [0.0, 1.0, 0.5, float("nan")]),
        ("long", [0, 1, 2**40, -1]),
        ("string", ["0", "1", "unsure", ""]),
        ("boolean", [False, True, None, None]),
    ],
)
def test_labels_other_than_0_and_1_are_ignored(spark, kind, marks):
    docs = documents(spark, list(enumerate("abcd")))
    labels = create_small_df(spark, list(enumerate(marks)), f"doc_id long, mark {kind}")
    assert collect_sorted(sample_labelled_examples(docs, labels, "mark", 10)) == [
        ("a", 0),
        ("b", 1),
    ]


def test_sample_is_bounded_and_independent_of_partition_count(spark):
    def collect_sample(num_partitions):
        ids_df = spark.range(0, 3_000, 1, num_partitions)
        df = ids_df.selectExpr("id AS doc_id", "string(id) AS text", "id % 2 AS mark")
        return collect_sorted(sample_labelled_examples(df, df, "mark", 50))

    sample = collect_sample(1)
    assert len(sample) == 50 and sample == collect_sample(5)
