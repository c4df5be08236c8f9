"""Test sequence packing with exact round trips and a brute-force sum-of-squares reference."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from swipewatch.llm import packing
from swipewatch.llm.packing import DocumentChunk, SumOfSquaresPacker
from swipewatch.llm.vocabulary import tokenizer_path
from tests.llm.support import documents, make_edge_case_rows
from tests.support import get_executed_plan, collect_sorted


def pack_sizes(sizes, capacity, max_padding):
    packer = SumOfSquaresPacker(capacity, max_padding)
    chunks = (
        DocumentChunk(doc_id, size, 0, np.arange(size))
        for doc_id, size in enumerate(sizes)
    )
    return [
        window for chunk in chunks for window in packer.add(chunk)
    ] + packer.finish()


def window_token_counts(windows):
    return sorted(sum(len(chunk.ids) for chunk in window) for window in windows)


def brute_force_token_counts(sizes, capacity):
    levels = Counter()
    for size in sizes:
        starts = sorted(
            {0, *(level for level in levels if level + size <= capacity)}, reverse=True
        )
        candidates = [
            levels - Counter([start]) + Counter([start + size]) for start in starts
        ]
        levels = min(
            candidates,
            key=lambda counts: sum(counts[n] ** 2 for n in range(1, capacity)),
        )
    return sorted(levels.elements())


@pytest.mark.parametrize("capacity", [1, 2, 9, 40])
def test_each_placement_minimizes_sum_of_squares(capacity):
    sizes = random.Random(capacity).choices(range(1, capacity + 1), k=400)
    assert window_token_counts(
        pack_sizes(sizes, capacity, 1.0)
    ) == brute_force_token_counts(sizes, capacity)


@pytest.mark.parametrize("sizes", [[51] * 300, [1, 99, 100, 101, 250, 70] * 50, [3]])
def test_filling_windows_removes_padding_and_preserves_tokens(sizes):
    windows = pack_sizes(sizes, 100, 0.0)
    assert (
        len(windows) == -(-sum(sizes) // 100)
        and max(window_token_counts(windows)) <= 100
    )
    tokens = defaultdict(list)
    for chunk in sorted(
        (chunk for window in windows for chunk in window), key=lambda c: c[:3]
    ):
        assert chunk.start == len(tokens[chunk.doc_id]) and len(chunk.ids)
        tokens[chunk.doc_id] += chunk.ids.tolist()
    assert list(tokens.values()) == [list(range(size)) for size in sizes]


def test_open_windows_are_bounded(monkeypatch):
    monkeypatch.setattr(packing, "MAX_OPEN_TOKENS", 1_000)
    packer = SumOfSquaresPacker(100, 1.0)
    flushed = [
        packer.add(DocumentChunk(doc_id, 51, 0, np.arange(51))) for doc_id in range(500)
    ]
    assert sum(map(len, flushed)) >= 490


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_contain_every_token_once_in_contiguous_sequences(odd_docs, name):
    chunks_df = packing.pack_documents(
        odd_docs, tokenizer_path(name), end_id=1, capacity=128
    )
    assert "Exchange" not in get_executed_plan(chunks_df)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = Counter()
    for doc_id, text in make_edge_case_rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))

    actual, seq_lengths = Counter(), Counter()
    for chunk in sorted(
        chunks_df.coalesce(1).collect(), key=lambda r: (r.sequence_id, r.offset)
    ):
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert (chunk.offset, chunk.length) == (
            seq_lengths[chunk.sequence_id],
            len(ids),
        )
        seq_lengths[chunk.sequence_id] += len(ids)
        tokens = enumerate(ids, chunk.start)
        actual.update((chunk.doc_id, chunk.doc_tokens, *token) for token in tokens)
    assert actual == expected
    assert max(seq_lengths.values()) == 128 and seq_lengths.total() > 0.98 * 128 * len(
        seq_lengths
    )


def test_packing_is_independent_of_row_order_within_partition(spark, tokenizer_file):
    first, second = (
        collect_sorted(
            packing.pack_documents(
                documents(spark, rows).coalesce(1), tokenizer_file, 1, 64
            )
        )
        for rows in (make_edge_case_rows(50), make_edge_case_rows(50)[::-1])
    )
    assert first == second


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    chunks_df = spark.sql(
        """VALUES (0, 1, 2, X'0200000003000000'), (0, 0, 1, X'01000000'),
                  (1, 0, 2, X'0400000005000000') AS (sequence_id, offset, length, ids)"""
    )
    sequences = collect_sorted(
        packing.assemble_sequences(chunks_df, pad_id=9, capacity=5)
    )
    ids = [
        (n_tokens, np.frombuffer(id_bytes, "<u4").tolist())
        for _, n_tokens, id_bytes in sequences
    ]
    assert ids == [(3, [1, 2, 3, 9, 9]), (2, [4, 5])]


def test_empty_input_returns_no_chunks(no_docs, tokenizer_file):
    assert packing.pack_documents(no_docs, tokenizer_file, 1).collect() == []
