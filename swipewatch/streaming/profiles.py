"""Streaming job that incrementally updates each user's spending baseline."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.operators import baselines
from swipewatch.sources import messages
from swipewatch.sources.versions import DeltaTable
from swipewatch.streaming.feeds import Feed, foreach_batch

PROFILE_SCHEMA = (
    "user_id string, tx_count bigint, amount_count bigint, avg_amount_user double, "
    "std_amount_user double, lowest_amount double, highest_amount double, "
    "last_paid_at timestamp_ntz"
)


def maintain_profiles(feed: Feed, path: str, checkpoint: str) -> DataFrame:
    """Merge each batch into the user profile table exactly once, and return the table.

    Each batch writes only the profiles aggregated from its own payments, regardless of table size.
    """
    table = DeltaTable(
        feed.stream.sparkSession, path, PROFILE_SCHEMA, baselines.merge_profiles
    )
    fields = ["user_id", "amount"]
    decode = partial(messages.decode_payments, fields=fields)
    feed = feed.decoded(decode, [*fields, "timestamp_utc"])
    last_paid_at = F.max("timestamp_utc").alias("last_paid_at")

    def merge_batch(batch: DataFrame, load_id: str) -> None:
        table.add(baselines.build_amount_profiles(batch, extra=[last_paid_at]), load_id)

    feed.run(foreach_batch(feed.stream, merge_batch, checkpoint))
    return table.read()
