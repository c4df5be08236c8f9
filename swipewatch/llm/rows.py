"""Row key and replication helpers for applying results computed on a few columns to full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, struct, xxhash64

_REPEAT_BATCH_SIZE = 1 << 16


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a composite ``key`` of id and content hash, since ids may be duplicated or null."""
    hashes = [xxhash64(column) for column in content_cols]
    return struct(col(id_col).alias("id"), xxhash64(*hashes).alias("content")).alias(
        "key"
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in ``count_col``, adding a zero-based ``repeat`` index."""
    last_index = col(count_col) - 1
    batch_starts = sequence(lit(0), last_index, lit(_REPEAT_BATCH_SIZE))
    indices = sequence(
        "repeat", least(col("repeat") + (_REPEAT_BATCH_SIZE - 1), last_index)
    )
    batches = df.filter(last_index >= 0).withColumn("repeat", explode(batch_starts))
    return batches.withColumn("repeat", explode(indices))


def replicate_documents(
    docs: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Replicate each document whose ``key`` is in ``copy_counts`` by its ``copies`` value.

    Rows are deduplicated by key first. The result has exactly the columns of ``docs``, regardless
    of their names, and the full rows are shuffled once.
    """
    deduped = docs.select(key, struct("*").alias("row")).dropDuplicates(["key"])
    return repeat_rows(
        deduped.join(copy_counts.select("key", "copies"), "key"), "copies"
    ).select("row.*")
