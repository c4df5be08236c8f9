"""Tokenizer file loading and a per-worker cache of results for distinct words."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from swipewatch.llm.text import TextParts

MAX_CACHE_BYTES = 48 << 20

# A tokenizer is whitespace-insensitive if it encodes this text the same whole and word by word.
_SPACING_PROBE = " One  two,\tthree's\n\n4 5 .\r\n\x0b\x0c(é) "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` JSON file, serialized to workers in the task closure."""

    definition: str
    word_by_word: bool

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read the file and detect whether words can be tokenized independently of context."""
        definition = Path(path).read_text(encoding="utf-8")
        encode = partial(cls(definition, False).load().encode, add_special_tokens=False)
        text_ids, *ids_per_word = (
            encode(text).ids for text in (_SPACING_PROBE, *_SPACING_PROBE.split())
        )
        added_tokens = [
            token["content"] for token in json.loads(definition)["added_tokens"]
        ]
        has_whitespace_token = any(
            content.split() != [content] for content in added_tokens
        )
        return cls(
            definition, text_ids == sum(ids_per_word, []) and not has_whitespace_token
        )

    def load(self) -> Tokenizer:
        """Build the ``Tokenizer`` with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def parts(self, texts: pa.Array) -> TextParts:
        """Split texts into parts that can be tokenized separately without changing the result."""
        return TextParts.words(texts) if self.word_by_word else TextParts.whole(texts)


class WordCache:
    """Caches the result of ``compute`` per word, in about ``max_bytes`` of Arrow arrays.

    When full, it evicts the most recently added words, since frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute([])

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the result for each distinct word, computing only the cache misses."""
        distinct_words = distinct_words.cast(pa.string())
        matches = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        words = pa.concat_arrays([self._words, new_words])
        results = pa.concat_arrays(
            [self._results, self._compute(np.asarray(new_words).tolist())]
        )
        requested_results = results.take(cache_indices)
        while len(words) and words.nbytes + results.nbytes > self._max_bytes:
            words, results = (
                column[: len(column) * 3 // 4] for column in (words, results)
            )
        self._words, self._results = words, results
        return requested_results
