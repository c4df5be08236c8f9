"""Pack tokenized documents into sequences using sum-of-squares online bin packing.

Each task tokenizes and packs its own partition, so there is no shuffle. A document is placed at the
fill level that minimizes the sum of squared open-bin counts per level. This keeps gaps of many
sizes available, so later documents are likely to find an exact fit.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from swipewatch.llm.text import batch_slices, text_or_empty
from swipewatch.llm.vocabulary import TokenizerFile, WordCache
from swipewatch.session import ship_package

ID_TYPE = np.dtype("<u4")

# Open bins are flushed once their total capacity exceeds this, which bounds task memory.
MAX_OPEN_TOKENS = 8 << 20

_WORDS_PER_CALL = 500
_CHUNK_COLUMNS = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack each row's tokens, followed by ``end_id``, into sequences of at most ``capacity``.

    Returns one row per document chunk: the document id, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence, contiguous from 0)
    and ``ids`` (little-endian uint32). Sequence ids are unique but not consecutive.

    A long document fills whole sequences, and its remainder is packed like a short one. Others are
    split only when a task flushes its open bins, as needed to reduce its padding ratio to
    ``max_padding``; 1 disables this. A null or empty text yields only the end id. Every row is a
    document, including duplicates and rows with a null id. Other columns are ignored, and empty
    input yields an empty result.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    ship_package(docs.sparkSession)
    id_field = StructField(id_col, docs.schema[id_col].dataType)
    schema = StructType([id_field, *StructType.fromDDL(_CHUNK_COLUMNS)])
    file = TokenizerFile.read(tokenizer_path)
    pack = partial(
        _pack_partition, file, end_id, capacity, max_padding, to_arrow_schema(schema)
    )
    # Sorting makes task retries deterministic; sorting by hash separates related documents.
    return (
        docs.select(text_or_empty(text_col).alias("text"), col(id_col).alias("id"))
        .sortWithinPartitions(xxhash64("id", "text"))
        .withColumn("partition", spark_partition_id())
        .mapInArrow(pack, schema)
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate :func:`pack_documents` chunks into ``tokens`` and ``ids`` per ``sequence_id``.

    The ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    chunk_ids = array_sort(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(chunk_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    num_tokens = F.sum("length")
    num_bytes = (
        when(bit_count(num_tokens) == 1, num_tokens).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return chunks.groupBy("sequence_id").agg(
        num_tokens.alias("tokens"),
        rpad(concatenated, num_bytes.cast("int"), padding).alias("ids"),
    )


class DocumentChunk(NamedTuple):
    """A contiguous span of tokens from one document."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[DocumentChunk, DocumentChunk]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


class SumOfSquaresPacker:
    """Bin packer that tracks one task's open bins by fill level. A bin is a list of chunks."""

    def __init__(self, capacity: int, max_padding: float):
        self._capacity = capacity
        self._max_padding = max_padding
        self._reset()

    def add(self, document: DocumentChunk) -> list[list[DocumentChunk]]:
        """Pack a document and return any bins closed as a result."""
        closed_bins = []
        while len(document.ids) > self._capacity:
            head, document = document.cut(self._capacity)
            closed_bins.append([head])
        level = self._best_level(len(document.ids))
        chunks = self._take(level) if level else []
        # Copy so that an open bin does not keep the whole batch slice's token buffer alive.
        chunks.append(document._replace(ids=document.ids.copy()))
        level += len(document.ids)
        if level == self._capacity:
            closed_bins.append(chunks)
        else:
            self._put(chunks, level)
        self._full += len(closed_bins)
        if self._open * self._capacity > MAX_OPEN_TOKENS:
            closed_bins += self.finish()
        return closed_bins

    def finish(self) -> list[list[DocumentChunk]]:
        """Flush all open bins, redistributing the emptiest ones while padding exceeds the limit."""
        open_bins = deque(chunks for level in self._windows for chunks in level)
        padding = sum(map(self._gap, open_bins))
        num_bins = self._full + len(open_bins)
        closed_bins = []
        while (
            padding >= self._capacity
            and padding > self._max_padding * num_bins * self._capacity
        ):
            for chunk in open_bins.popleft():
                while len(chunk.ids):
                    free_space = self._gap(open_bins[0])
                    head, chunk = chunk.cut(free_space)
                    open_bins[0].append(head)
                    if len(head.ids) == free_space:
                        closed_bins.append(open_bins.popleft())
            padding = padding - self._capacity
            num_bins = num_bins - 1
        self._reset()
        return closed_bins + list(open_bins)

    def _best_level(self, size: int) -> int:
        """Return the fill level (0 for a new bin) that minimizes the sum of squares.

        Moving a bin from a level with n bins to one with m adds (2m + 1) - (2n - 1). Empty and
        full bins are excluded from the sum. Ties go to the highest level.
        """
        source_counts = self._counts[: self._capacity - size + 1]
        delta = 2 * (self._counts[size:] - source_counts + 1)
        delta[0] -= 1
        delta[-1] -= 1
        delta[1:][source_counts[1:] == 0] = np.iinfo(delta.dtype).max
        return len(delta) - 1 - int(delta[::-1].argmin())

    def _take(self, level: int) -> list[DocumentChunk]:
        self._counts[level] -= 1
        self._open -= 1
        return self._windows[level].pop()

    def _put(self, chunks: list[DocumentChunk], level: int) -> None:
        self._counts[level] += 1
        self._open += 1
        self._windows[level].append(chunks)

    def _gap(self, chunks: list[DocumentChunk]) -> int:
        return self._capacity - sum(len(chunk.ids) for chunk in chunks)

    def _reset(self) -> None:
        self._counts = np.zeros(self._capacity + 1, np.int32)
        self._windows = [[] for _ in range(self._capacity)]
        self._open = self._full = 0


def _pack_partition(
    file: TokenizerFile,
    end_id: int,
    capacity: int,
    max_padding: float,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    packer = SumOfSquaresPacker(capacity, max_padding)
    sequence_ids = iter(())
    for slice_index, (texts, doc_ids, partition_ids) in enumerate(
        batch_slices(batches)
    ):
        if slice_index == 0:
            sequence_ids = count(partition_ids[0].as_py() << 32)
        closed_bins = []
        for doc_id, ids in zip(
            doc_ids.to_pylist(), _tokenize_texts(file, texts, end_id)
        ):
            closed_bins += packer.add(DocumentChunk(doc_id, len(ids), 0, ids))
        yield _build_chunk_batch(closed_bins, sequence_ids, schema)
    yield _build_chunk_batch(packer.finish(), sequence_ids, schema)


def _build_chunk_batch(
    bins: list[list[DocumentChunk]], sequence_ids: Iterator[int], schema: pa.Schema
) -> pa.RecordBatch:
    rows = []
    for chunks, sequence_id in zip(bins, sequence_ids):
        offset = 0
        for doc_id, doc_tokens, start, ids in chunks:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _tokenize_texts(
    file: TokenizerFile, texts: pa.Array, end_id: int
) -> list[np.ndarray]:
    """Return each text's token ids with ``end_id`` appended."""
    parts = file.parts(texts)
    encoded = _get_worker_cache(file)(parts.distinct).take(parts.codes)
    bounds = encoded.offsets.to_numpy()[parts.bounds]
    ids = np.insert(encoded.values.to_numpy(), bounds[1:], end_id).astype(
        ID_TYPE, copy=False
    )
    return [
        ids[start:stop] for start, stop in pairwise(bounds + np.arange(len(bounds)))
    ]


@lru_cache(maxsize=1)
def _get_worker_cache(file: TokenizerFile) -> WordCache:
    return WordCache(
        partial(_encode, file.load(), _WORDS_PER_CALL if file.word_by_word else 1)
    )


def _encode(tokenizer: Tokenizer, per_call: int, strings: list[str]) -> pa.Array:
    """Encode each string to token ids, in batches of ``per_call`` strings."""
    ids = [np.empty(0, ID_TYPE)]
    lengths = [np.zeros(1, np.int64)]
    for start in range(0, len(strings), per_call):
        batch = strings[start : start + per_call]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, ID_TYPE))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    offsets = np.concatenate(lengths).cumsum().astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids))
