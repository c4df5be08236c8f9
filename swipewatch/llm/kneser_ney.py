"""A word-level language model with interpolated modified Kneser-Ney smoothing.

Let ``a`` be an n-gram's adjusted count: its raw count at the highest order, and otherwise the
number of distinct words preceding it. With ``D`` the order's discount for a count of 1, 2 or 3+::

    P(w | h) = (a(h w) - D(a(h w)) + backoff_mass(h) * P(w | h without its first word)) / total(h)

``total(h)`` sums ``a`` over all words following the context ``h``, and ``backoff_mass(h)`` sums
their discounts. Unseen contexts are skipped, and unigrams are interpolated with a uniform
distribution over the vocabulary plus one unknown word. Each text is padded with start tokens to
fill its first contexts, and terminated with an end token. No pruning is applied.

There is one table per order, built from the highest down with one pass over the texts and one
shuffle each. Tables are keyed by the hash of the whole n-gram, so frequent words or contexts cause
no skew, and no words are shuffled or stored. Instead, each pass rescans every occurrence of the
next higher order's n-grams. An n-gram with total count ``c`` has weight ``1 / c`` per occurrence,
so each distinct n-gram contributes exactly 1 to the statistics of its context and of its suffix.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode_outer,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from swipewatch.llm.hash_arrays import (
    HashCounts,
    HashTableSubset,
    HashTable,
    write_hash_table,
)
from swipewatch.llm.hashing import DistinctHashes, chain_hashes, word_hashes
from swipewatch.llm.text import batch_slices, make_text_udf, text_or_empty
from swipewatch.session import ship_package
from swipewatch.sources import storage

TEXT_BYTES_PER_SHARD = 10 << 20

# Fallback discounts for counts of 1, 2 and 3+, if a corpus is too small or atypical for estimates.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# Table columns. As an n-gram: its raw and adjusted counts. As a context: its total, and the number
# of following words with an adjusted count of 1, 2 and 3+. The top order has only the raw count.
_SEEN = 0
_ADJUSTED = 1
_TOTAL = 2
_FOLLOWERS = slice(3, 6)
_TABLE_WIDTH = 6

# Hashes of the start and end tokens.
_START, _END = np.uint64(1), np.uint64(2)

_SCORE_FIELDS = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class NgramLevel:
    """The count table and summary statistics for one n-gram order.

    ``with_count[k - 1]`` is the number of n-grams with adjusted count ``k``, for ``k`` from 1 to 4.
    """

    table: HashTable
    seen: int
    total: int
    distinct: int
    with_count: Sequence[int]

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for counts of 0, 1, 2 and 3+, using Chen and Goodman's estimates."""
        n = self.with_count
        if all(n):
            base_discount = n[0] / (n[0] + 2 * n[1])
            estimates = [
                k - (k + 1) * base_discount * n[k] / n[k - 1] for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *DEFAULT_DISCOUNTS])

    @property
    def freed(self) -> float:
        """The backoff mass: the sum of the discounts of all n-grams."""
        n1, n2, *_ = self.with_count
        return float(self.discounts @ [0, n1, n2, self.distinct - n1 - n2])


@dataclass(frozen=True)
class NgramModel:
    """A stored n-gram model, with levels in ascending order starting from unigrams."""

    levels: tuple[NgramLevel, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramModel:
        """Load the model most recently saved to ``path`` by :func:`fit_ngram_model`."""
        levels = []
        for level in storage.read_json(spark, f"{path}/model.json"):
            name, shards, width = level.pop("table")
            levels.append(
                NgramLevel(
                    HashTable.open(spark, f"{path}/{name}", shards, width), **level
                )
            )
        return cls(tuple(levels))

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return self.levels[0].seen


def fit_ngram_model(
    docs: DataFrame,
    path: str | None = None,
    order: int = 3,
    text_col: str = "text",
    bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> NgramModel:
    """Count all n-grams in the full texts and save the model to ``path`` or the shared folder.

    Texts are split on ASCII whitespace, with A-Z lowercased. Nulls are treated as empty, and
    duplicate rows are counted each time. With empty input, the unknown word has probability 1.
    ``docs`` is read several times and must be deterministic.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = docs.sparkSession
    ship_package(spark)
    path = path or storage.create_unique_folder(spark, "ngram-model")
    texts = docs.select(text_or_empty(text_col).alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    shards = math.ceil(total_bytes / bytes_per_shard)

    levels, metadata, longer = [], [], None
    for length in range(order, 0, -1):
        rows = _with_table_subsets(texts, {length + 1: longer} if longer else {})
        name = write_hash_table(rows, partial(_count, length, longer), shards, path)
        width = _TABLE_WIDTH if longer else 1
        longer = HashTable.open(spark, f"{path}/{name}", shards, width)
        stats = _figures(spark, longer)
        levels.insert(0, NgramLevel(longer, **stats))
        metadata.insert(0, {"table": [name, shards, width], **stats})
    storage.write_json(spark, f"{path}/model.json", metadata)
    return NgramModel(tuple(levels))


def with_ngram_scores(
    docs: DataFrame, model: NgramModel, text_col: str = "text"
) -> DataFrame:
    """Add model scores for each full text, without a shuffle if workers can memory-map the model.

    - ``n_tokens``: the number of words plus the end token; ``n_known``: those seen in training.
    - ``score``: the text's log10 probability; ``perplexity``: ``10 ** (-score / n_tokens)``.
    - ``base_score``: a baseline ``score`` from a unigram model with add-0.5 smoothing.

    Nulls are treated as empty, and duplicate rows get the same scores. Existing columns with these
    names are replaced. Empty input returns an empty DataFrame.
    """
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in _SCORE_FIELDS.items())
    rows = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    rows = _with_table_subsets(
        rows, dict(enumerate((level.table for level in model.levels), 1))
    )
    scores = make_text_udf(partial(_score_texts, model), f"struct<{fields}>")(
        *rows.columns[1:]
    )
    row = col("row")
    for name in _SCORE_FIELDS:
        row = row.withField(name, col("scores")[name])
    scored = rows.withColumn("scores", scores).select(row.alias("row")).select("row.*")
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


class _Tokens:
    """Concatenated word hashes for a batch of texts, each wrapped in start and end tokens."""

    def __init__(self, texts: pa.Array):
        words, offsets = word_hashes(pc.ascii_lower(texts))
        self.starts = offsets[:-1] + 2 * np.arange(len(texts))
        self.counts = np.diff(offsets) + 1
        self._hashes = np.insert(
            words, offsets.repeat(2)[1:-1], np.tile([_START, _END], len(texts))
        )

    def ngrams(self, order: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each position, for lengths 1 to ``order``."""
        hashes = self._hashes
        yield hashes
        for _ in range(order - 1):
            hashes = chain_hashes(np.roll(hashes, 1), self._hashes)
            hashes[self.starts] = _START
            yield hashes

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, excluding the start token."""
        values = values.copy()
        values[self.starts] = 0
        return np.add.reduceat(values, self.starts)


def _with_table_subsets(df: DataFrame, tables: Mapping[int, HashTable]) -> DataFrame:
    """Add each table's entries for the n-grams of ``text``, unless all tables are memory-mapped."""
    if all(table.folder for table in tables.values()):
        return df
    with_ids = joined = storage.checkpoint_reliably(
        df.withColumn("asker", monotonically_increasing_id())
    )
    for length, table in tables.items():
        hashes = make_text_udf(partial(_ngram_lists, length), "array<long>")("text")
        requests = with_ids.select(
            "asker", explode_outer(array_distinct(hashes)).alias("hash")
        )
        subsets = table.excerpts(requests).withColumnRenamed(
            "excerpt", f"excerpt_{length}"
        )
        joined = joined.join(subsets, "asker", "left")
    return joined.drop("asker")


def _ngram_lists(length: int, texts: pa.Array) -> pa.Array:
    tokens = _Tokens(texts)
    *_, hashes = tokens.ngrams(length)
    offsets = np.append(tokens.starts, len(hashes)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))


def _count(
    length: int, longer: HashTable | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[HashCounts]:
    """Yield one order's partial counts per slice of texts, given the next higher order's table."""
    for texts, *subsets in batch_slices(batches):
        tokens = _Tokens(texts)
        if longer is None:
            *_, hashes = tokens.ngrams(length)
            ngrams = DistinctHashes.of(np.delete(hashes, tokens.starts))
            yield ngrams.hashes, ngrams.counts()[:, None]
        else:
            *_, hashes, extension_hashes = tokens.ngrams(length + 1)
            ngrams = DistinctHashes.of(hashes)
            table = HashTableSubset(*subsets, longer.width) if subsets else longer
            yield ngrams.hashes, _lower_order_counts(
                ngrams, DistinctHashes.of(extension_hashes), table
            )


def _lower_order_counts(
    ngrams: DistinctHashes,
    extensions: DistinctHashes,
    longer: HashTable | HashTableSubset,
) -> np.ndarray:
    """Compute a row of counts per n-gram from the (n+1)-grams ending at the same positions."""
    local_counts = extensions.counts() * (extensions.hashes != _START)
    inverse = ngrams.numbers()
    positions = extensions.firsts()
    suffixes = inverse.take(positions)
    contexts = inverse.take(positions - 1)

    global_counts = longer.look_up(extensions.hashes, _ADJUSTED + 1)
    if (global_counts[_SEEN] < local_counts).any():
        raise ValueError("The texts have changed while their n-grams were counted")
    weights = local_counts / np.maximum(global_counts[_SEEN], 1)
    adjusted = _adjusted_counts(global_counts)
    contributions = [
        (suffixes, local_counts),
        (suffixes, weights),
        (contexts, weights * adjusted),
        (contexts, weights * (adjusted == 1)),
        (contexts, weights * (adjusted == 2)),
        (contexts, weights * (adjusted > 2)),
    ]
    return np.stack(
        [np.bincount(*pair, len(ngrams.hashes)) for pair in contributions]
    ).T


def _adjusted_counts(counts: np.ndarray) -> np.ndarray:
    return counts[_ADJUSTED if len(counts) > _ADJUSTED else _SEEN]


def _figures(spark: SparkSession, table: HashTable) -> dict:
    """Compute the summary statistics of an :class:`NgramLevel` from its table."""
    raw_count = col("counts")[_SEEN]
    adjusted = col("counts")[_ADJUSTED] if table.width == _TABLE_WIDTH else raw_count

    def sum_over_entries(value: Column) -> Column:
        return zeroifnull(F.sum(value.cast("long") * col("entries")))

    stats = table.census(spark).agg(
        sum_over_entries(raw_count).alias("seen"),
        sum_over_entries(adjusted).alias("total"),
        sum_over_entries(adjusted > 0).alias("distinct"),
        array(*(sum_over_entries(adjusted == count) for count in range(1, 5))).alias(
            "with_count"
        ),
    )
    return stats.first().asDict()


def _score_texts(model: NgramModel, texts: pa.Array, *excerpts: pa.Array) -> pa.Array:
    tokens, unigrams = _Tokens(texts), model.levels[0]
    vocab_size = unigrams.distinct + 1
    probabilities = 1 / vocab_size
    total, backoff_mass = (unigrams.total, unigrams.freed) if unigrams.total else (1, 1)
    level_inputs = (
        model.levels,
        model.levels[1:],
        tokens.ngrams(len(model.levels)),
        excerpts,
    )
    for level, next_level, hashes, subset in zip_longest(*level_inputs):
        table = (
            level.table
            if subset is None
            else HashTableSubset(subset, level.table.width)
        )
        ngrams = DistinctHashes.of(hashes)
        counts = table.look_up(ngrams.hashes)
        inverse = ngrams.numbers()
        adjusted = _adjusted_counts(counts)
        discounted = adjusted - level.discounts.take(
            adjusted.astype(np.intp), mode="clip"
        )
        probabilities = (discounted[inverse] + backoff_mass * probabilities) / total
        if level is unigrams:
            unigram_counts = counts[_SEEN][inverse]
        if next_level:
            # An unseen context backs off to the lower-order probability unchanged.
            contexts = np.roll(inverse, 1)
            is_unseen = counts[_TOTAL] == 0
            total = (counts[_TOTAL] + is_unseen)[contexts]
            backoff_mass = (next_level.discounts[1:] @ counts[_FOLLOWERS] + is_unseen)[
                contexts
            ]

    baseline = (unigram_counts + 0.5) / (unigrams.seen + 0.5 * vocab_size)
    sums = map(
        tokens.total,
        [
            (unigram_counts > 0).astype(np.int64),
            np.log10(baseline),
            np.log10(probabilities),
        ],
    )
    return pa.StructArray.from_arrays([tokens.counts, *sums], list(_SCORE_FIELDS))
