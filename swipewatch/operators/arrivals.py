"""Payment decoding, lateness measurement and deduplication for incoming messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from swipewatch.functions import clock
from swipewatch.operators.ordering import with_running_max
from swipewatch.operators.risk import with_local_time
from swipewatch.operators.skew import look_up
from swipewatch.sources.messages import PAYMENT_FIELDS, decode_payments

ARRIVAL_ORDER = ("broker_time", "message_id")
LOCAL_PAYMENT_COLUMNS = (
    "message_id",
    *PAYMENT_FIELDS,
    "timestamp_utc",
    "event_time",
    "event_date",
)


def with_local_payment(raw: DataFrame) -> DataFrame:
    """Add typed payment columns and the local time and date to messages in the current schema."""
    return with_local_time(decode_payments(raw), "timestamp_utc")


def to_local_payments(raw: DataFrame) -> DataFrame:
    """Decode messages in the current schema and select :data:`LOCAL_PAYMENT_COLUMNS`."""
    return with_local_payment(raw).select(*LOCAL_PAYMENT_COLUMNS)


def with_lag(messages_df: DataFrame, time_col: str) -> DataFrame:
    """Add ``frontier``, the maximum ``time_col`` of strictly earlier arrivals, and ``lag_micros``.

    The lag is how far a message is behind that high-water mark, or 0 if it is not late.
    """
    arrivals_df = messages_df.groupBy("broker_time").agg(
        F.max(time_col).alias("latest")
    )
    frontiers_df = with_running_max(arrivals_df, [], ["broker_time"], "latest").select(
        "broker_time", col("latest_before").alias("frontier")
    )
    lag_micros = clock.epoch_micros(col("frontier")) - clock.epoch_micros(col(time_col))
    joined_df = look_up(messages_df, frontiers_df, ["broker_time"])
    return joined_df.withColumn("lag_micros", greatest(lag_micros, lit(0)))


def deduplicate_messages(
    messages_df: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return the first message to arrive for each non-null transaction ID, plus ``extra_aggs``.

    Ties go to the lowest message ID.
    """
    payload_cols = [
        name
        for name in messages_df.columns
        if name not in ("transaction_id", *ARRIVAL_ORDER)
    ]
    return (
        messages_df.filter(col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min(struct(*ARRIVAL_ORDER, *payload_cols)).alias("_first"), *extra_aggs)
        .select("*", "_first.*")
        .drop("_first")
    )
