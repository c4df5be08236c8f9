"""Near-duplicate detection using 64-bit SimHash fingerprints of word shingles.

The texts are read once. Identical fingerprints are deduplicated first, so any number of duplicates
takes a single index entry and document pairs are never materialized.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, xxhash64

from swipewatch.llm.components import connected_components
from swipewatch.llm.gray_index import SHARD_ROWS, find_hamming_edges
from swipewatch.llm.lanes import salt_bucket, collect_salt_buckets, explode_salt_buckets
from swipewatch.llm.rows import row_key, replicate_documents
from swipewatch.llm.text import TextParts, raw_bytes, make_text_udf
from swipewatch.sources.storage import checkpoint_reliably

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 16
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the strict bitwise majority of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` words
    joined by spaces, or all words if there are fewer. Repeated shingles count each time, and a
    text with no words hashes to 0.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, its :func:`simhash` as ``fingerprint``, and its ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved, other columns are ignored, and empty input returns an empty result.
    """
    members = checkpoint_reliably(
        docs.select(
            _nulls_last_key(id_col, text_col), _fingerprint(text_col, shingle_words)
        )
    )
    groups = explode_salt_buckets(fingerprint_components(members, max_distance))
    return (
        members.select("*", _member_salt_bucket())
        .join(groups, ["fingerprint", "lane"])
        .select(col("key.id"), "fingerprint", col("component.id"))
        .toDF(id_col, "fingerprint", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` component, with its smallest id.

    All columns are preserved. The texts are shuffled once, to join with the keys to keep.
    """
    key = _nulls_last_key(id_col, text_col)
    members = docs.select(key, _fingerprint(text_col, shingle_words))
    groups = fingerprint_components(members, max_distance)
    canonical_keys = groups.filter(col("first") == col("component")).select(
        "first", lit(1)
    )
    return replicate_documents(docs, key, canonical_keys.toDF("key", "copies"))


def fingerprint_components(
    members: DataFrame, max_distance: int = MAX_DISTANCE, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return one row per distinct ``fingerprint`` in ``members``, with its connected component.

    ``members`` needs a ``key`` of any orderable type. ``first`` is the smallest key with that
    fingerprint, ``component`` is the smallest key in its component, and ``lanes`` holds the salt
    buckets of the fingerprint's members.
    """
    salted = members.select("key", "fingerprint", _member_salt_bucket())
    groups = checkpoint_reliably(
        salted.groupBy("fingerprint").agg(
            F.min("key").alias("first"), collect_salt_buckets()
        )
    )
    node = struct(xxhash64("fingerprint").alias("rank"), "fingerprint").alias("node")
    leaders = connected_components(
        find_hamming_edges(groups.select(node), max_distance, shard_rows)
    )

    leaders = leaders.select(
        "node.fingerprint", col("leader.fingerprint").alias("leader")
    )
    with_leader = checkpoint_reliably(groups.join(leaders, "fingerprint", "left"))
    isolated = with_leader.filter(col("leader").isNull()).withColumn(
        "component", col("first")
    )
    connected = with_leader.dropna(subset="leader").select(
        "*", salt_bucket("fingerprint")
    )
    min_keys = connected.groupBy("leader").agg(
        F.min("first").alias("component"), collect_salt_buckets()
    )
    with_component = connected.join(
        explode_salt_buckets(min_keys), ["leader", "lane"]
    ).drop("lane")
    return isolated.unionByName(with_component).drop("leader")


def _nulls_last_key(id_col: str, text_col: str) -> Column:
    """Build a row key that sorts null ids last."""
    content = row_key(id_col, text_col)["content"].alias("content")
    id_is_null = col(id_col).isNull().alias("missing")
    return struct(id_is_null, col(id_col).alias("id"), content).alias("key")


def _member_salt_bucket() -> Column:
    """Salt by key and partition id, so that even rows sharing a key are spread across buckets.

    The salt is stable for checkpointed rows, which are always read in the same partition.
    """
    return salt_bucket("key", spark_partition_id())


def _fingerprint(text_col: str, shingle_words: int) -> Column:
    return simhash(text_col, shingle_words).alias("fingerprint")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    hashes, text_indices = _shingle_hashes(
        TextParts.words(pc.ascii_lower(texts)), shingle_words
    )
    bin_offsets = text_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _shingle_hashes(
    words: TextParts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle and the index of its source text."""
    positions = np.arange(len(words.owners))
    text_ends = words.bounds[words.owners + 1]
    shingle_starts = positions[
        (positions + shingle_words <= text_ends)
        | (positions == words.bounds[words.owners])
    ]
    # Append a space to each word so that every shingle is a contiguous byte range.
    word_bytes, offsets = raw_bytes(
        pc.binary_join_element_wise(words.values.cast(pa.string()), "", " ")
    )
    starts = offsets[shingle_starts]
    stops = (
        offsets[np.minimum(shingle_starts + shingle_words, text_ends[shingle_starts])]
        - 1
    )

    content = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.empty(len(shingle_starts), "<u8")
    for batch_start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        byte_ranges = zip(starts[batch].tolist(), stops[batch].tolist())
        hashes[batch] = [
            digest(content[start:stop], SEED) for start, stop in byte_ranges
        ]
    return hashes, words.owners[shingle_starts]
