"""Skew-resistant exact deduplication using only built-in DataFrame functions.

Duplicates are aggregated in three stages: map-side, by salted digest, and across salts. However
many duplicates a text has, the second stage receives one row per map task, spread over the salts,
and the third receives one row per salt. Every stage groups by the full text as well as its digest,
so hash collisions never merge different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    max_by,
    sha2,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from swipewatch.llm.lanes import salt_bucket, collect_salt_buckets, explode_salt_buckets
from swipewatch.sources.storage import checkpoint_reliably

NUM_SALTS = 256

Digest = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    """Return the SHA-256 of the UTF-8 bytes as lowercase hex."""
    return sha2(content, 256)


def find_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Digest = sha256,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` flag and text ``digest``.

    Texts must match exactly, with null treated as empty. The largest id in each group is kept; a
    null id is kept only if the group has no other. Repeated rows are each counted and produce
    identical output rows. Other columns are ignored, and empty input produces empty output.
    """
    hashed = _hash_texts(
        docs, text_col, digest, col(id_col).alias("id"), salt_bucket(id_col)
    )
    partial_aggs = hashed.groupBy("digest", _partition_salt(salts), "content").agg(
        F.max("id").alias("id"), count("*").alias("size"), collect_salt_buckets()
    )
    final_aggs = (
        partial_aggs.repartition("digest")
        .groupBy("digest", "content")
        .agg(
            F.max("id").alias("keep_id"),
            F.sum("size").alias("group_size"),
            array_distinct(flatten(collect_list("lanes"))).alias("lanes"),
        )
    )

    # A collision-free digest identifies its group, so the text need not be shuffled again.
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    groups = final_aggs.withColumn("proof", when(has_collision, col("content"))).drop(
        "content"
    )
    groups = checkpoint_reliably(groups.hint("rebalance", "digest"))
    matched = hashed.join(explode_salt_buckets(groups), ["digest", "lane"])
    if groups.agg(count("proof")).first()[0]:
        matched = matched.filter(
            col("proof").isNull() | (col("proof") == col("content"))
        )
    return matched.select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Digest = xxhash64,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Return exactly one kept row per :func:`find_duplicate_groups` group, with all columns.

    The digest is only used for partitioning and sorting here, so a short hash is sufficient.
    """
    hashed = _hash_texts(
        docs, text_col, digest, col(id_col).alias("id"), struct("*").alias("row")
    )
    # Shuffle the text only in the grouping key; the row struct just records whether it was null.
    placeholder = when(col("row")[text_col].isNotNull(), lit(""))
    stripped = hashed.withColumn("row", col("row").withField(text_col, placeholder))
    agg_exprs = [
        F.max("id").alias("id"),
        max_by("row", struct("id", col("row")[text_col])).alias("row"),
    ]
    partial_aggs = stripped.groupBy("digest", _partition_salt(salts), "content").agg(
        *agg_exprs
    )
    final_aggs = partial_aggs.groupBy("digest", "content").agg(*agg_exprs)
    restored_text = when(col("row")[text_col].isNotNull(), col("content"))
    return final_aggs.select(
        col("row").withField(text_col, restored_text).alias("row")
    ).select("row.*")


def _hash_texts(
    docs: DataFrame, text_col: str, digest: Digest, *columns: Column
) -> DataFrame:
    content = coalesce(text_col, lit(""))
    return docs.select(
        digest(content).alias("digest"), content.alias("content"), *columns
    )


def _partition_salt(salts: int) -> Column:
    """Assign one salt per partition, so map-side aggregation can combine all its duplicates."""
    return (spark_partition_id() % salts).alias("salt")
