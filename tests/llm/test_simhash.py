"""Test SimHash fingerprints, the Gray-order index and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id, struct

from swipewatch.llm import gray_index, simhash
from swipewatch.llm.components import connected_components
from swipewatch.llm.gray_index import GrayIndex
from swipewatch.sources.tables import create_small_df
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_sorted_tuples, collect_sorted


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = split_words(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def close_pairs(values, max_distance):
    pairs = combinations(enumerate(values), 2)
    return [(i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= max_distance]


def reference_clusters(values, max_distance):
    """Return each value's connected component as a set of indices."""
    clusters = [{index} for index in range(len(values))]
    for left, right in close_pairs(values, max_distance):
        if clusters[left] is not clusters[right]:
            for index in (merged := clusters[left] | clusters[right]):
                clusters[index] = merged
    return clusters


def make_skewed_fingerprints():
    """Return isolated values, near-duplicate chains and a dense cluster varying in only 12 bits."""
    rng, values = random.Random(5), {0, 2**64 - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 25])):
            values.add(value)
            for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 3])):
                value ^= 1 << bit
    return sorted(values | {0xABCD << 48 | rng.getrandbits(12) for _ in range(150)})


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 77, 2**63, 2**64 - 1], np.uint64)
    assert (
        gray_index.gray_rank(ranks ^ ranks >> np.uint64(1)).tolist() == ranks.tolist()
    )


@pytest.mark.parametrize(
    ("size", "distance"), [(1, 2), (5, 63), (600, 0), (600, 2), (600, 7)]
)
def test_index_finds_every_close_pair_once(monkeypatch, size, distance):
    monkeypatch.setattr(gray_index, "_VISITS_AT_ONCE", 100)
    values = make_skewed_fingerprints()[-size:]
    batches = GrayIndex(np.array(values, np.uint64)).close_pairs(distance)
    pairs = [tuple(sorted(pair)) for batch in batches for pair in zip(*batch)]
    assert sorted(pairs) == close_pairs(values, distance)


def test_shared_bits_are_stored_once_in_ancestor_nodes():
    root, *lower_levels = GrayIndex(
        np.arange(256, dtype=np.uint64) + np.uint64(0xAB00)
    ).levels
    assert [array.tolist() for array in root] == [[2**64 - 256], [0xAB00]]
    assert [set(masks.tolist()) for masks, _ in lower_levels] == [
        {0xC0},
        {0x30},
        {0x0C},
        {0x03},
    ]


def test_skewed_shards_are_split_without_losing_edges(strained):
    values = make_skewed_fingerprints()
    rows = [(key, to_signed_int64(value)) for key, value in enumerate(values)]
    fingerprints_df = create_small_df(strained, rows, "key long, fingerprint long")
    components_df = simhash.fingerprint_components(fingerprints_df, shard_rows=3)
    assert collect_sorted(components_df, "first", "component") == list(
        enumerate(map(min, reference_clusters(values, 2)))
    )

    shards_df = gray_index._assign_shards(
        fingerprints_df.select(struct("fingerprint").alias("node")), 2, 3
    )
    sizes = [size for _, size in shards_df.groupBy("shard").count().collect()]
    assert max(sizes) <= 3 * gray_index.MAX_SHARD_SKEW and sum(sizes) > 3 * len(values)


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = random.Random(6).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((5_000, leaf) for leaf in range(1_000, 3_000))]
    components_df = connected_components(
        create_small_df(spark, edges, "node long, other long")
    )
    assert collect_sorted(components_df.groupBy("leader").count()) == [
        (0, 300),
        (1_000, 2_001),
    ]


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text, fingerprint, component) rows, including near-duplicate chains."""
    rng = random.Random(7)
    rows = make_edge_case_rows(3_000)
    for base_id in range(100, 160, 10):
        words = prose(rng, 700).split()
        for edit in range(6):
            words[rng.randrange(700)] = "changed"
            rows.append((base_id + 9 - edit, " ".join(words)))
    fingerprints = [fingerprint(text) for _, text in rows]
    cluster_doc_ids = (
        {rows[index][0] for index in cluster} - {None}
        for cluster in reference_clusters(fingerprints, 2)
    )
    min_ids = (min(doc_ids, default=None) for doc_ids in cluster_doc_ids)
    return [
        (*row, to_signed_int64(bits), min_id)
        for row, bits, min_id in zip(rows, fingerprints, min_ids)
    ]


def test_assigns_fingerprint_and_component_to_every_row(spark, corpus):
    assert len({row[3] for row in corpus}) < len({row[2] for row in corpus}) - 5
    docs = with_conflicting_columns(documents(spark, [row[:2] for row in corpus]))
    assert collect_sorted(simhash.find_near_duplicate_groups(docs)) == to_sorted_tuples(
        (row[0], *row[2:]) for row in corpus
    )


def test_deduplication_keeps_one_row_per_component(spark, corpus):
    docs = with_conflicting_columns(documents(spark, [row[:2] for row in corpus]))
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    components = set(
        map(frozenset, reference_clusters([row[2] % 2**64 for row in corpus], 2))
    )
    assert collect_sorted(deduped_df, "doc_id") == to_sorted_tuples(
        [corpus[min(component)][3]] for component in components
    )


def test_many_duplicates_with_null_ids_are_spread_across_partitions(strained):
    docs = strained.range(0, 3_200, 1, 16).selectExpr(
        "bigint(NULL) AS doc_id", "'same' AS text"
    )
    partition_counts = (
        simhash.find_near_duplicate_groups(docs)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == 3_200 and max(sizes) <= 1_200


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).collect() == []
