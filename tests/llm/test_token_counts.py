"""Test token counts against the tokenizers library and a naive BPE merge implementation."""

import json
import random
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from swipewatch.llm.token_counts import count_merges, with_token_counts
from swipewatch.llm.vocabulary import WordCache, tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import to_sorted_tuples, collect_sorted


def reference_merge_count(symbols, ranks):
    tokens = list(symbols)
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return len(symbols) - len(tokens)


def test_heap_merge_count_matches_reference():
    rng = random.Random(3)
    pairs = list(product(["a", "b", "aa", "ab", "ba", "aab"], repeat=2))
    for _ in range(2_000):
        ranks = {pair: rank for rank, pair in enumerate(rng.sample(pairs, 15))}
        symbols = rng.choices("ab", k=rng.randrange(14))
        assert count_merges(symbols, ranks) == reference_merge_count(symbols, ranks)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_tokenizer_output(spark, name):
    rng = random.Random(4)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    fragments = [*" \t\n'sTe1.Σ́ ß语🙂<|>", "ll", "<|endoftext|>"]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=30))) for n in range(100, 600)
    ]
    expected = []
    for doc_id, text in rows:
        n_tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), n_tokens, n_tokens > 20))
    docs = with_conflicting_columns(documents(spark, rows)).coalesce(2)
    counts_df = with_token_counts(docs, tokenizer_path(name), limit=20)
    assert collect_sorted(
        counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(no_docs, tokenizer_file):
    assert with_token_counts(no_docs, tokenizer_file).collect() == []


def test_rejects_tokenizer_that_is_not_plain_bpe(no_docs, tokenizer_file, tmp_path):
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    config["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-pair"):
        with_token_counts(no_docs, str(tmp_path / "other.json"))


def test_full_cache_keeps_earliest_entries_and_returns_correct_values():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array([len(word) for word in words], pa.int32())

    cache = WordCache(compute_lengths, max_bytes=100)
    for size in range(1, 40):
        assert cache(pa.array(["x" * size, "the"])).to_pylist() == [size, 3]
    cache(pa.array(["x" * 30]))
    assert (cache_misses.count("the"), cache_misses.count("x" * 30)) == (1, 2)
