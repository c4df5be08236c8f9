"""BPE token counting that applies merges with a heap and a linked list, without producing ids."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from swipewatch.llm.text import make_text_udf
from swipewatch.llm.vocabulary import TokenizerFile, WordCache

# BPE model options under which the token count no longer equals symbols minus merges.
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 2048, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row, without a shuffle.

    ``n_tokens`` is the length of the full text when encoded with the ``tokenizers`` file, with no
    special tokens added; a special token that appears in the text counts as one. Null is treated as
    empty, duplicate rows get the same counts, and existing columns with these names are replaced.
    """
    file = TokenizerFile.read(tokenizer_path)
    model = json.loads(file.definition)["model"]
    if model["type"] != "BPE" or any(
        model.get(option) for option in _UNSUPPORTED_OPTIONS
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-pair tokenizer")
    count_udf = make_text_udf(partial(_count_tokens, file), "long")
    n_bytes = coalesce(octet_length(text_col), lit(0)).cast("long")
    with_counts = docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_udf(text_col)}
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges of adjacent symbols, applied lowest rank first and leftmost on ties.

    The symbols form a doubly linked list, and a heap holds the candidate pairs. Entries made stale
    by an earlier merge are detected by a rank mismatch and skipped, so n symbols take O(n log n).
    """
    get_rank = ranks.get
    pair_ranks = map(get_rank, pairwise(symbols))
    heap = [(rank, left) for left, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    # None is the sentinel for both ends of the list, at index len(symbols) and index -1.
    nodes = [*symbols, None]
    next_index = [*range(1, len(nodes)), -1]
    prev_index = list(range(-1, len(symbols)))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((nodes[left], nodes[right])) != rank:
            continue
        merged = nodes[left] = nodes[left] + nodes[right]
        nodes[right] = None
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        num_merges += 1
        if (rank := get_rank((nodes[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, nodes[successor]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


class _MergeCounter:
    """Counts tokens per string, using ``tokenizers`` only to normalize and pre-tokenize."""

    def __init__(self, file: TokenizerFile):
        definition = json.loads(file.definition)
        tokenizer = file.load()
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._word_end = definition["model"].get("end_of_word_suffix") or ""
        self._ranks = {
            tuple(merge.split(" ") if isinstance(merge, str) else merge): rank
            for rank, merge in enumerate(definition["model"]["merges"])
        }
        added_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )

    def __call__(self, strings: list[str]) -> pa.Array:
        return pa.array(map(self._count, strings), pa.int32(), size=len(strings))

    def _count(self, string: str) -> int:
        segments = self._special.split(string)
        num_tokens = len(segments) - 1
        for segment in segments:
            normalized = (
                self._normalizer.normalize_str(segment) if self._normalizer else segment
            )
            for pre_token, _ in self._splitter.pre_tokenize_str(normalized):
                symbols = list(pre_token)
                symbols[-1] += self._word_end
                num_tokens += len(symbols) - count_merges(symbols, self._ranks)
        return num_tokens


@lru_cache(maxsize=1)
def _get_worker_cache(file: TokenizerFile) -> WordCache:
    return WordCache(_MergeCounter(file))


def _count_tokens(file: TokenizerFile, texts: pa.Array) -> pa.Array:
    parts = file.parts(texts)
    counts = _get_worker_cache(file)(parts.distinct).to_numpy()
    return pa.array(parts.total(counts[parts.codes]).astype(np.int64))
