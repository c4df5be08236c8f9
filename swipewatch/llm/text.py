"""Helpers for passing whole texts to NumPy in size-bounded slices and splitting them into words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)

from swipewatch.session import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Worker memory scales with this value or the longest text, regardless of Spark's batch size.
SLICE_BYTES = 3 << 20


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def text_slices(
    texts: pa.Array, *extra_cols: pa.Array
) -> Iterator[tuple[pa.Array, ...]]:
    """Split columns into row slices of at most :data:`SLICE_BYTES` of text, plus one more text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    split_points = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *split_points.tolist(), len(texts)]):
        yield tuple(column[start:stop] for column in (texts, *extra_cols))


def batch_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, ...]]:
    """Yield the :func:`text_slices` of record batches whose first column holds the texts."""
    for batch in batches:
        yield from text_slices(*batch.columns)


def make_text_udf(
    compute: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF from a function mapping a text slice and extra columns to row values."""
    ship_package(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(*chunk) for chunk in text_slices(*columns)])

    udf = arrow_udf(apply_in_slices, result_type)
    return lambda text, *extra_cols: udf(text_or_empty(text), *extra_cols)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit each string."""
    _, offsets, data = (binary := values.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), width)


@dataclass(frozen=True)
class TextParts:
    """The flattened words or lines of several texts; ``bounds[i:i + 2]`` delimits text ``i``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> TextParts:
        """Split texts into words, as defined by :data:`WORD_PATTERN`."""
        return cls._without_empty(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> TextParts:
        """Split texts into non-empty lines."""
        return cls._without_empty(pc.split_pattern(texts, "\n"))

    @classmethod
    def whole(cls, texts: pa.Array) -> TextParts:
        """Treat each text as a single part."""
        return cls(texts, np.arange(len(texts) + 1))

    @classmethod
    def _without_empty(cls, lists: pa.Array) -> TextParts:
        values = lists.flatten()
        bounds = lists.offsets.to_numpy().astype(np.int64)
        nonempty = pc.binary_length(values).to_numpy() > 0
        return cls(
            values.filter(nonempty),
            bounds - np.flatnonzero(~nonempty).searchsorted(bounds),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of parts in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each part's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def distinct(self) -> pa.Array:
        """The distinct parts. Use :attr:`codes` to map results on these back to all parts."""
        return self._encoded.dictionary

    @cached_property
    def codes(self) -> np.ndarray:
        """The index of each part in :attr:`distinct`."""
        return self._encoded.indices.to_numpy().astype(np.intp)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    def total(self, amounts: np.ndarray) -> np.ndarray:
        """Sum the per-part ``amounts`` for each text."""
        return np.bincount(self.owners, amounts, len(self.counts))

    def how_many(self, mask: np.ndarray) -> np.ndarray:
        """Count the parts selected by ``mask`` in each text."""
        return np.diff(np.flatnonzero(mask).searchsorted(self.bounds))
