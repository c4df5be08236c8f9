"""Streaming jobs that count each user's legacy-schema messages in event-time windows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_micros, unix_micros, window

from swipewatch.functions import clock
from swipewatch.functions.rules import SHORT_VELOCITY_LIMIT, VelocityLimit
from swipewatch.operators import velocity
from swipewatch.sources import datasets, messages, storage
from swipewatch.streaming.feeds import Feed, append_to_parquet, foreach_batch

# Allowed lateness: how far a message may lag the latest event time and still be counted.
LATENESS_SECONDS = 600

# Spark's watermark starts in 1970, so event times are shifted over 2,000 years ahead for counting.
_SHIFT_SECONDS = 64 * 10**9


def land_final_sliding_counts(
    feed: Feed,
    output: str,
    checkpoint: str,
    limit: VelocityLimit = SHORT_VELOCITY_LIMIT,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Append each sliding window's final count once the watermark passes the end of the window."""
    feed = _decode_payment_feed(feed)
    counts = _window_counts(feed.stream, limit.seconds, 1, lateness_seconds)
    flagged_df = counts.withColumn("is_rapid_tx", limit.exceeded_by(col("tx_count")))
    return append_to_parquet(feed, flagged_df, output, checkpoint)


def track_fixed_counts(
    feed: Feed,
    output: str,
    checkpoint: str,
    limit: VelocityLimit = SHORT_VELOCITY_LIMIT,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Append every update to a tumbling window's count, and return the latest count per window."""
    spark = feed.stream.sparkSession
    feed = _decode_payment_feed(feed)
    counts = _window_counts(feed.stream, limit.seconds, limit.seconds, lateness_seconds)
    updates = counts.drop("window_end")

    def write_batch(batch: DataFrame, load_id: str) -> None:
        datasets.append_load(batch, output, load_id)

    storage.make_folder(spark, output)
    feed.run(foreach_batch(updates, write_batch, checkpoint).outputMode("update"))
    # Counts increase monotonically, so the maximum is the latest value.
    return (
        datasets.read_dataset(spark, output, updates.schema)
        .groupBy("user_id", "window_start")
        .agg(F.max("tx_count").alias("tx_count"))
        .withColumn("is_rapid_tx", limit.exceeded_by(col("tx_count")))
    )


def _decode_payment_feed(feed: Feed) -> Feed:
    decode = partial(messages.decode_legacy_payments, fields=["user_id"])
    return feed.decoded(decode, ["user_id", "timestamp_ts"])


def _window_counts(
    payments: DataFrame, window_seconds: int, slide_seconds: int, lateness_seconds: int
) -> DataFrame:
    """Count payments per user and window. Spark evicts window state after the allowed lateness."""
    shift_micros = _SHIFT_SECONDS // slide_seconds * slide_seconds * 1_000_000
    paid_at = timestamp_micros(clock.epoch_micros(col("timestamp_ts")) + shift_micros)

    def get_window_bound(name: str) -> Column:
        micros = unix_micros(f"window.{name}") - shift_micros
        return clock.from_epoch(micros, "MICROSECOND").alias(f"window_{name}")

    return (
        velocity.filter_with_user_and_time(payments, "timestamp_ts")
        .select("user_id", paid_at.alias("paid_at"))
        .withWatermark("paid_at", f"{lateness_seconds} seconds")
        .groupBy(
            "user_id",
            window("paid_at", f"{window_seconds} seconds", f"{slide_seconds} seconds"),
        )
        .agg(count("*").alias("tx_count"))
        .select(
            "user_id", get_window_bound("start"), get_window_bound("end"), "tx_count"
        )
    )
