"""Test text slicing, word splitting and hashing."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from swipewatch.llm import text
from swipewatch.llm.hashing import DistinctHashes, word_hashes
from swipewatch.llm.rows import repeat_rows
from swipewatch.llm.text import TextParts
from tests.llm.support import make_edge_case_rows, prose, split_words
from tests.support import to_sorted_tuples, collect_sorted

TEXTS = st.lists(st.text("ab \t\n\x0b\x0c\r\x00\x1cé 🙂", max_size=40), max_size=6)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(TEXTS)
def test_words_and_hashes_match_reference_split(texts):
    column = pa.array(["skipped", *texts])[1:]
    expected = [word for t in texts for word in split_words(t)]
    words, (hashes, offsets) = TextParts.words(column), word_hashes(column)
    assert words.values.to_pylist() == expected
    assert (
        words.counts.tolist()
        == np.diff(offsets).tolist()
        == [len(split_words(t)) for t in texts]
    )
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_similar_words_have_different_hashes():
    words = set(
        prose(
            random.Random(1), 200_000, "a b abababab babababa aaaaaaaa \0 c d e"
        ).split()
    )
    assert len(set(word_hashes(pa.array(words))[0].tolist())) == len(words)


@hypothesis_settings
@given(st.lists(st.sampled_from([0, 1, 2, 5, 2**63, 2**63 + 1, 2**64 - 1])))
def test_distinct_hashes_detects_low_bit_differences(values):
    values = np.array(values, np.uint64)
    distinct = DistinctHashes.of(values)
    actual = distinct.hashes, distinct.firsts(), distinct.numbers(), distinct.counts()
    assert [array.tolist() for array in actual] == [
        array.tolist() for array in np.unique_all(values)
    ]


def test_slices_are_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(text, "SLICE_BYTES", 10)
    texts = ["abc", "", "d" * 25, "e", "f" * 9, "g" * 9, ""]
    slices = [part.to_pylist() for (part,) in text.text_slices(pa.array(texts))]
    assert sum(slices, []) == texts
    assert all(len("".join(part[1:])) < 10 for part in slices)


def test_spark_word_count_matches_reference_split(odd_docs):
    counts_df = odd_docs.select("doc_id", text.word_count("text"))
    assert collect_sorted(counts_df) == to_sorted_tuples(
        (doc_id, len(split_words(t))) for doc_id, t in make_edge_case_rows()
    )


def test_repeat_rows_handles_zero_and_large_counts(spark):
    df = spark.range(1).selectExpr("explode(array(0L, 1L, 65536L, 140000L)) AS times")
    counts_df = repeat_rows(df, "times").distinct().groupBy("times").count()
    assert collect_sorted(counts_df) == [(1, 1), (65_536, 65_536), (140_000, 140_000)]
