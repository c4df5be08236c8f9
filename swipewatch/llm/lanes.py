"""Salting helpers for joining group aggregates back to their rows on a skewed key.

Each row is assigned one of :data:`NUM_SALT_BUCKETS` salt buckets. A group's aggregate is replicated
only for the buckets in use, so hot keys are spread over many tasks at no cost to small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

NUM_SALT_BUCKETS = 1024


def salt_bucket(*columns: Column | str) -> Column:
    """Hash ``columns`` into a salt bucket named ``lane``. They should vary within a group."""
    return pmod(xxhash64(*columns), lit(NUM_SALT_BUCKETS)).cast("short").alias("lane")


def collect_salt_buckets() -> Column:
    """Collect a group's distinct salt buckets as ``lanes`` (at most :data:`NUM_SALT_BUCKETS`)."""
    return collect_set("lane").alias("lanes")


def explode_salt_buckets(groups: DataFrame) -> DataFrame:
    """Return one row per group and used salt bucket, to join on the group key and ``lane``."""
    return groups.withColumn("lane", explode("lanes")).drop("lanes")
