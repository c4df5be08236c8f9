"""Lookup tables from 64-bit hashes to counts, aggregated by Spark and memory-mapped by its workers.

A table is range-partitioned by hash into shards. Each shard file contains, in order: a header of
three sizes, the sorted hashes, the distinct rows of counts, and each hash's row index. Most hashes
share a few rows, so with this dictionary encoding an entry takes nine or ten bytes.

A table that is too large to memory-map on every worker is read through a join instead, which gives
each input row a subset containing only the entries it needs.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from swipewatch.llm.hashing import DistinctHashes
from swipewatch.llm.text import matrix_to_list_array, list_array_to_matrix
from swipewatch.operators import skew
from swipewatch.session import sql_settings
from swipewatch.sources import storage

# Sorted, distinct hashes, and a row of (possibly fractional) counts for each.
HashCounts = tuple[np.ndarray, np.ndarray]
CountExtractor = Callable[[Iterable[pa.RecordBatch]], Iterator[HashCounts]]

# Tables up to this size are memory-mapped by every worker, and shipped to each executor if needed.
MAX_MAPPED_SHARDS = 2_048

# Maximum number of ranges a task splits its hashes into, to avoid tiny blocks.
FAN_OUT = 512

_MERGE_THRESHOLD = 1 << 20
_BLOCK_ARROW_SCHEMA = pa.schema(
    dict(
        shard="int32", entries="int32", kind="string", hashes="binary", amounts="binary"
    )
)
_BLOCK_SCHEMA = from_arrow_schema(_BLOCK_ARROW_SCHEMA)
_CODEC = "zstd"

# Once a table is written, its shuffle files are no longer needed, even if executors are lost.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class HashTable:
    """A stored table. Workers memory-map it from ``folder``, which is None if it is too large."""

    path: str
    shards: int
    width: int
    folder: str | None

    @classmethod
    def open(cls, spark: SparkSession, path: str, shards: int, width: int) -> HashTable:
        """Open the table in place, or have each executor fetch it if it is in remote storage."""
        if shards > MAX_MAPPED_SHARDS:
            return cls(path, shards, width, None)
        folder = storage.mounted_path(spark, path)
        if folder is None:
            spark.sparkContext.addFile(path, recursive=True)
        return cls(path, shards, width, folder or path.rpartition("/")[2])

    def look_up(self, hashes: np.ndarray, width: int | None = None) -> np.ndarray:
        """Return the first ``width`` counts for the sorted ``hashes``, shaped (counts, hashes).

        Runs on a worker. Unknown hashes get zeros.
        """
        counts = np.zeros((min(width or self.width, self.width), len(hashes)))
        for shard, shard_slice in _split_by_shard(hashes, self.shards):
            keys, rows, row_ids = _mmap_shard(self.folder, shard, self.width)
            if len(keys):
                indices = _interpolation_search(keys, hashes[shard_slice])
                is_match = keys.take(indices) == hashes[shard_slice]
                counts[:, shard_slice] = rows.take(
                    row_ids.take(indices) * is_match, axis=0
                ).T[: len(counts)]
        return counts

    def excerpts(self, requests: DataFrame) -> DataFrame:
        """Look up each ``hash`` in ``requests`` and collect an ``excerpt`` array per ``asker``."""

        def decode_entries(
            hashes: np.ndarray, rows: np.ndarray, row_ids: np.ndarray
        ) -> dict:
            return {
                "hash": hashes.view(np.int64),
                "counts": matrix_to_list_array(rows[row_ids]),
            }

        table = self._from_shards(
            requests.sparkSession, decode_entries, "hash long, counts array<double>"
        )
        matched = skew.look_up(requests, table.hint("merge"), ["hash"]).dropna(
            subset="counts"
        )
        subset = collect_list(struct("hash", "counts")).alias("excerpt")
        return matched.groupBy("asker").agg(subset)

    def census(self, spark: SparkSession) -> DataFrame:
        """Return each shard's distinct ``counts`` rows and the number of ``entries`` for each."""

        def count_entries(_: np.ndarray, rows: np.ndarray, row_ids: np.ndarray) -> dict:
            entries = np.bincount(row_ids, minlength=len(rows))
            return {
                "counts": matrix_to_list_array(rows.astype(np.int64)),
                "entries": entries,
            }

        return self._from_shards(
            spark, count_entries, "counts array<long>, entries long"
        )

    def _from_shards(
        self, spark: SparkSession, columns: Callable, schema: str
    ) -> DataFrame:
        """Build a DataFrame by calling ``columns`` on each shard's hashes, rows and row indices."""

        def read_mapped_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                yield pa.record_batch(
                    columns(*_mmap_shard(self.folder, shard, self.width))
                )

        def read_shard_files(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for content in chain.from_iterable(batch["content"] for batch in batches):
                arrays = _read_shard(pa.BufferReader(content.as_buffer()), self.width)
                yield pa.record_batch(columns(*arrays))

        if self.folder:
            num_partitions = min(self.shards, spark.sparkContext.defaultParallelism)
            return spark.range(self.shards, numPartitions=num_partitions).mapInArrow(
                read_mapped_shards, schema
            )
        files = spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        return files.select("content").mapInArrow(read_shard_files, schema)


class HashTableSubset:
    """An in-memory lookup over :meth:`HashTable.excerpts`, matching the table for those hashes."""

    def __init__(self, excerpts: pa.Array, width: int):
        hashes, counts = excerpts.flatten().flatten()
        distinct = DistinctHashes.of(hashes.to_numpy().view(np.uint64))
        self._hashes = pa.array(distinct.hashes)
        self._rows = np.pad(
            list_array_to_matrix(counts, width)[distinct.firsts()], ((0, 1), (0, 0))
        )

    def look_up(self, hashes: np.ndarray, width: int | None = None) -> np.ndarray:
        """See :meth:`HashTable.look_up`."""
        indices = pc.index_in(hashes, value_set=self._hashes).fill_null(-1).to_numpy()
        return self._rows[indices].T[:width]


def write_hash_table(
    rows: DataFrame, measure: CountExtractor, shards: int, parent: str
) -> str:
    """Sum the counts from ``measure`` by hash, round them to integers and write the table.

    Returns the name of the new table's folder within ``parent``. Spark's text writer stores each
    shard byte for byte, and commits it only once even if tasks are retried.
    """
    ranges = min(shards, FAN_OUT)
    blocks = rows.mapInArrow(
        partial(_extract_count_blocks, measure, ranges), _BLOCK_SCHEMA
    )
    while ranges < shards:
        salt = pmod(xxhash64("hashes"), lit(shards // ranges + 1))
        repartitioned = blocks.repartition(shards, "shard", salt).sortWithinPartitions(
            "shard"
        )
        ranges = min(shards, ranges * FAN_OUT)
        blocks = repartitioned.mapInArrow(
            partial(_extract_count_blocks, _partial_sums, ranges), _BLOCK_SCHEMA
        )

    name = f"table-{uuid.uuid4().hex}"
    files = (
        blocks.repartitionById(shards, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_build_shard_files, "shard int, content binary")
        .select("shard", col("content").cast("string"))
    )
    with sql_settings(blocks.sparkSession, _SHUFFLE_CLEANUP_CONF):
        files.write.partitionBy("shard").text(f"{parent}/{name}", compression="none")
    return name


def _split_by_shard(hashes: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """Yield the ID of each non-empty shard and its slice of the sorted ``hashes``."""
    shard_ids = (hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(shard_ids.view(np.int64), prepend=-1)).tolist()
    for start, stop in pairwise([*starts, len(hashes)]):
        yield int(shard_ids[start]), slice(start, stop)


def _interpolation_search(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's index in the sorted ``keys``, or an arbitrary valid index if absent.

    Hashes are uniformly distributed, so three interpolation steps get within a few positions of
    nearly all of them. This touches far fewer pages of a memory-mapped file than binary search,
    which is the fallback for the rest.
    """
    density = len(keys) / (int(keys[-1]) - int(keys[0]) + 1)
    indices = 0
    for _ in range(3):
        deltas = (hashes - keys.take(indices, mode="clip")).view(np.int64)
        indices = indices + (deltas * density).astype(np.intp)
    indices -= 8
    for step in (8, 4, 2, 1):
        indices += step * (keys.take(indices + step, mode="clip") <= hashes)
    lower = keys.take(indices, mode="clip")
    upper = keys.take(indices + 1, mode="clip")
    misses = np.flatnonzero((lower > hashes) | (upper <= hashes))
    indices[misses] = keys.searchsorted(hashes[misses])
    return np.minimum(indices, len(keys) - 1, out=indices)


def _extract_count_blocks(
    measure: CountExtractor, ranges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for hashes, amounts in measure(batches):
        yield _encode_blocks(hashes, amounts, ranges)


def _group_by_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[list[HashCounts]]]]:
    """Group blocks by hash range and decode them in chunks of bounded size."""

    def iter_chunks(blocks: Iterable[dict]) -> Iterator[list[HashCounts]]:
        chunk, num_entries = [], 0
        for block in blocks:
            if num_entries > _MERGE_THRESHOLD:
                yield chunk
                chunk, num_entries = [], 0
            chunk.append(_decode_block(block))
            num_entries += block["entries"]
        yield chunk

    blocks = chain.from_iterable(batch.to_pylist() for batch in batches)
    return (
        (range_id, iter_chunks(group))
        for range_id, group in groupby(blocks, itemgetter("shard"))
    )


def _partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[HashCounts]:
    for _, chunks in _group_by_range(batches):
        yield from map(_merge_counts, chunks)


def _build_shard_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, chunks in _group_by_range(batches):
        (sums,) = reduce(lambda acc, chunk: [_merge_counts(acc + chunk)], chunks, [])
        content = [_serialize_shard(*sums)]
        yield pa.record_batch(
            {"shard": pa.array([shard], pa.int32()), "content": content}
        )


def _encode_blocks(
    hashes: np.ndarray, amounts: np.ndarray, ranges: int
) -> pa.RecordBatch:
    """Encode sorted hashes and their rows of counts as one compressed block per hash range."""
    # float32 is exact for integers below 2**24, and precise enough for sums of fractions.
    dtype = "f4" if amounts.max(initial=0) < 1 << 24 else "f8"
    hash_codec = pa.Codec(_CODEC, 1)
    count_codec = pa.Codec(_CODEC, 6)
    blocks = []
    for shard, shard_slice in _split_by_shard(hashes, ranges):
        # Deltas between sorted hashes are small, so their high bytes compress very well.
        deltas = (
            np.diff(hashes[shard_slice], prepend=np.uint64(0))
            .view(np.uint8)
            .reshape(-1, 8)
        )
        byte_planes = hash_codec.compress(np.ascontiguousarray(deltas.T), asbytes=True)
        rows = count_codec.compress(
            np.ascontiguousarray(amounts[shard_slice], dtype), asbytes=True
        )
        blocks.append((shard, len(deltas), dtype, byte_planes, rows))
    return pa.RecordBatch.from_struct_array(
        pa.array(blocks, pa.struct(_BLOCK_ARROW_SCHEMA))
    )


def _decode_block(block: dict) -> HashCounts:
    byte_planes, amounts = (
        pa.CompressedInputStream(pa.BufferReader(block[name]), _CODEC).read()
        for name in ("hashes", "amounts")
    )
    deltas = np.ascontiguousarray(np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T)
    rows = np.frombuffer(amounts, block["kind"]).reshape(block["entries"], -1)
    return deltas.view(np.uint64).cumsum(), rows


def _merge_counts(parts: list[HashCounts]) -> HashCounts:
    distinct = DistinctHashes.of(np.concatenate([hashes for hashes, _ in parts]))
    inverse = distinct.numbers()
    width = parts[0][1].shape[1]
    sums = np.empty((len(distinct.hashes), width), order="F")
    for column in range(width):
        sums[:, column] = np.bincount(
            inverse, np.concatenate([counts[:, column] for _, counts in parts])
        )
    return distinct.hashes, sums


def _serialize_shard(hashes: np.ndarray, sums: np.ndarray) -> bytes:
    counts, row_ids = np.rint(sums, out=sums), np.zeros(len(hashes), np.int64)
    # Encode each row as a mixed-radix integer, factorizing first wherever it would overflow int64.
    for column in counts.T:
        digits = column.astype(np.int64)
        if (int(row_ids.max()) + 1) * (int(digits.max()) + 1) >= 2**63:
            row_ids, digits = _factorize(row_ids), _factorize(digits)
        row_ids = row_ids * (digits.max() + 1) + digits
    row_ids = _factorize(row_ids)
    unique_indices = np.empty(row_ids.max() + 1, np.intp)
    unique_indices[row_ids] = np.arange(len(row_ids))
    # Row 0 holds the zeros returned for unknown hashes.
    rows = np.pad(counts[unique_indices], ((1, 0), (0, 0)))
    row_ids = (row_ids + 1).astype(np.min_scalar_type(len(rows)))
    header = np.array([len(hashes), len(rows), row_ids.itemsize], np.uint64)
    return b"".join(array.tobytes() for array in (header, hashes, rows, row_ids))


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, with equal values sharing a code."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


@lru_cache(maxsize=8 * MAX_MAPPED_SHARDS)
def _mmap_shard(
    folder: str, shard: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Memory-map a shard's hashes, rows and row indices. Workers on one host share the pages."""
    root = Path(folder if os.path.isabs(folder) else SparkFiles.get(folder)).resolve(
        strict=True
    )
    file = next(root.glob(f"shard={shard}/part-*"), None)
    if file is None:
        return np.empty(0, np.uint64), np.zeros((1, width)), np.empty(0, np.uint8)
    with pa.memory_map(str(file)) as mapped:
        return _read_shard(mapped, width)


def _read_shard(
    file: pa.NativeFile, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    def read_array(dtype: str, length: int) -> np.ndarray:
        return np.frombuffer(file.read_buffer(length * np.dtype(dtype).itemsize), dtype)

    num_entries, num_rows, row_id_bytes = read_array("u8", 3).tolist()
    hashes = read_array("u8", num_entries)
    counts = read_array("f8", num_rows * width).reshape(num_rows, width)
    return hashes, counts, read_array(f"u{row_id_bytes}", num_entries)
