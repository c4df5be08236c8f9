"""Vectorized 64-bit hashing of words and word sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swipewatch.llm.text import raw_bytes

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the word hashes and each text's offsets into them."""
    data, offsets = raw_bytes(
        pc.binary_join_element_wise(" ", texts.cast(pa.string()), " " * 8, "")
    )
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    starts, stops = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T + 1
    uint64_windows = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)

    def hash_chunks(chunk_starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = uint64_windows[chunk_starts] & _LOW_BYTE_MASKS.take(
            bytes_left, mode="clip"
        )
        return _mix(_mix(chunks + bytes_left.view(np.uint64) * _GOLDEN_GAMMA))

    # A word's hash is the sum of its chunk hashes, each mixed with the distance to the word's end.
    lengths = stops - starts
    hashes = hash_chunks(starts, lengths)
    if len(long_words := np.flatnonzero(lengths > 8)):
        extra_chunks = (lengths[long_words] - 1) // 8
        chunk_offsets = extra_chunks.cumsum() - extra_chunks
        word_indices = long_words.repeat(extra_chunks)
        byte_offsets = 8 * (
            np.arange(1, len(word_indices) + 1) - chunk_offsets.repeat(extra_chunks)
        )
        tail_hashes = hash_chunks(
            starts[word_indices] + byte_offsets, lengths[word_indices] - byte_offsets
        )
        hashes[long_words] += np.add.reduceat(tail_hashes, chunk_offsets)
    return hashes, starts.searchsorted(offsets)


def chain_hashes(prefix_hashes: np.ndarray, last_word_hashes: np.ndarray) -> np.ndarray:
    """Hash each word sequence by combining the hashes of its prefix and its last word."""
    return _mix(prefix_hashes * _MIX_MULTIPLIER_1 + last_word_hashes)


class DistinctHashes(NamedTuple):
    """The distinct ``hashes`` of an array in ascending order, and the indices where they occur.

    Hash ``i`` occurs at indices ``order[bounds[i]:bounds[i + 1]]``.
    """

    hashes: np.ndarray
    order: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> DistinctHashes:
        """Deduplicate like ``np.unique``, but several times faster on pseudorandom values."""
        # A value sort is far cheaper than an argsort, so pack the indices into the low bits.
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
        keys.sort()
        order = np.bitwise_and(keys, index_mask, out=keys).view(np.int64)
        sorted_hashes = hashes.take(order)
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            permutation = sorted_hashes.argsort(kind="stable")
            order = order[permutation]
            sorted_hashes = sorted_hashes[permutation]
        is_boundary = np.ones(len(hashes) + 1, bool)
        np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_boundary[1:-1])
        bounds = np.flatnonzero(is_boundary)
        return cls(sorted_hashes.take(bounds[:-1]), order, bounds)

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each hash."""
        return np.diff(self.bounds)

    def firsts(self) -> np.ndarray:
        """Return the index of the first occurrence of each hash."""
        return self.order.take(self.bounds[:-1])

    def numbers(self) -> np.ndarray:
        """Return the inverse indices, which map each input element to its index in ``hashes``."""
        increments = np.zeros(len(self.order), np.int32)
        inverse = np.empty(len(self.order), np.int32)
        increments[self.bounds[1:-1]] = 1
        inverse[self.order] = increments.cumsum(out=increments)
        return inverse.astype(np.intp)


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to the values in place."""
    values ^= values >> np.uint64(31)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(29)
    return values
