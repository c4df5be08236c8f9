"""Streaming jobs that decode messages and write them to Parquet with exactly-once semantics."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, struct, when

from swipewatch.functions.arithmetic import all_not_null, indicator
from swipewatch.functions.rules import FIVE_FLAG_RULES, RiskRules
from swipewatch.operators import arrivals, baselines, features, quality, risk
from swipewatch.operators.currency import DollarRates
from swipewatch.operators.skew import (
    detect_hot_keys,
    fits_in_one_partition,
    salted_join,
)
from swipewatch.sources import datasets, messages, storage
from swipewatch.sources.tables import LANDED_SCHEMA
from swipewatch.streaming.feeds import Feed, append_to_parquet, foreach_batch

# Maximum number of rows per batch shown in monitoring previews.
SHOWN_ROWS = 20


def land_with_risk(
    feed: Feed,
    rates: DollarRates,
    output: str,
    checkpoint: str,
    rules: RiskRules = FIVE_FLAG_RULES,
) -> DataFrame:
    """Flag and label messages using per-batch statistics, and append them by local date partition.

    Late, duplicate and malformed messages are all written. Returns the full output dataset.
    """
    spark = feed.stream.sparkSession
    feed = feed.decoded(arrivals.with_local_payment, arrivals.LOCAL_PAYMENT_COLUMNS)
    preview_columns = [
        "event_time",
        "user_id",
        "merchant",
        "amount",
        *risk.RISK_COLUMNS,
    ]

    def write_batch(batch: DataFrame, load_id: str) -> None:
        # Small batches skip hot key detection, so they are read only once and need no caching.
        with nullcontext() if fits_in_one_partition(batch) else storage.cached(batch):
            flagged_df = risk.with_five_flags(batch, "timestamp_utc", rates, rules)
            datasets.append_load(flagged_df, output, load_id, ["event_date"])
        # Reading a few rows back is far cheaper than recomputing the batch for the preview.
        load_dirs = datasets.load_folders(spark, output, load_id, ["event_date"])
        load_df = features.filter_labelled(
            spark.read.schema(LANDED_SCHEMA).parquet(*load_dirs)
        )
        quality.log_preview(
            load_df.select(*preview_columns), f"Landed load {load_id}", SHOWN_ROWS
        )

    storage.make_folder(spark, output)
    feed.run(foreach_batch(feed.stream, write_batch, checkpoint))
    return datasets.read_dataset(spark, output, LANDED_SCHEMA)


def land_legacy_payments(feed: Feed, output: str, checkpoint: str) -> DataFrame:
    """Append legacy-schema messages as typed payments, ready for burst feature preparation."""
    payments = messages.decode_legacy_payments(feed.stream).select(
        "message_id", *messages.LEGACY_FIELDS, "timestamp_text", "timestamp_ts"
    )
    return append_to_parquet(feed, payments, output, checkpoint)


def quarantine_invalid_messages(
    feed: Feed, output: str, quarantine: str, checkpoint: str
) -> DataFrame:
    """Write valid messages decoded; quarantine and return the rest with raw payload and reason."""
    spark = feed.stream.sparkSession
    decoded_df = messages.decode_payments(feed.stream).withColumn(
        "reason", messages.rejection_reason()
    )
    rejected_columns = [*feed.stream.columns, "reason"]
    valid_columns = [
        "message_id",
        "broker_time",
        *messages.PAYMENT_FIELDS,
        "timestamp_utc",
    ]
    is_rejected = col("reason").isNotNull()

    def route_batch(batch: DataFrame, load_id: str) -> None:
        with storage.cached(batch):
            rejected_df = batch.filter(is_rejected).select(*rejected_columns)
            datasets.append_load(rejected_df.hint("rebalance"), quarantine, load_id)
            valid_df = batch.filter(~is_rejected).select(*valid_columns)
            datasets.append_load(valid_df, output, load_id)

    storage.make_folder(spark, quarantine)
    # Keep the raw payload only for rejected messages, to avoid doubling the cached batch size.
    pruned_df = decoded_df.withColumn("value", when(is_rejected, col("value")))
    feed.run(foreach_batch(pruned_df, route_batch, checkpoint))
    return datasets.read_dataset(
        spark, quarantine, decoded_df.select(*rejected_columns).schema
    )


def land_with_history_flags(
    feed: Feed,
    history: DataFrame,
    output: str,
    checkpoint: str,
    rules: RiskRules = FIVE_FLAG_RULES,
) -> DataFrame:
    """Flag new merchants and amount anomalies from payment history, independently of batch size.

    The history is aggregated once at startup and is not updated by incoming messages.
    """
    spark = feed.stream.sparkSession
    fields = ["user_id", "merchant", "amount"]
    profiles = storage.checkpoint_reliably(
        baselines.build_amount_profiles(history).select(
            "user_id", "avg_amount_user", "std_amount_user"
        )
    )
    merchant_counts = storage.checkpoint_reliably(baselines.merchant_counts(history))
    payments = messages.decode_payments(feed.stream, fields).select(
        "message_id", *fields
    )
    schema = (
        "message_id bigint, user_id string, merchant string, amount double, "
        "avg_amount_user double, std_amount_user double, history_visits bigint, "
        "is_new_merchant int, is_amount_anomaly int"
    )

    def write_batch(batch: DataFrame, load_id: str) -> None:
        join_keys = ["user_id", "merchant"]
        visit_count = when(
            all_not_null(join_keys), coalesce("merchant_count_user", lit(0))
        )
        flags = {
            "history_visits": visit_count,
            "is_new_merchant": indicator(visit_count == 0),
            "is_amount_anomaly": rules.is_anomaly(col("amount")),
        }
        with storage.cached(batch):
            hot_user, hot_user_merchant = detect_hot_keys(batch, ["user_id"], join_keys)
            with_profiles = salted_join(batch, profiles, ["user_id"], hot_user)
            enriched_df = salted_join(
                with_profiles, merchant_counts, join_keys, hot_user_merchant
            )
            flagged_df = enriched_df.withColumns(flags).drop("merchant_count_user")
            datasets.append_load(flagged_df, output, load_id)

    storage.make_folder(spark, output)
    feed.run(foreach_batch(payments, write_batch, checkpoint))
    return datasets.read_dataset(spark, output, schema)


def land_deduplicated_payments(feed: Feed, output: str, checkpoint: str) -> DataFrame:
    """Deduplicate payments, keeping the earliest delivery no matter how late duplicates arrive.

    The checkpointed state holds only each transaction id and its earliest arrival, and batches
    never read the output. If an earlier delivery is processed after a later one was written, it is
    appended with ``supersedes`` set. Superseded rows are excluded from the returned DataFrame.
    """
    spark = feed.stream.sparkSession
    fields = ["transaction_id", "user_id", "amount"]
    payments = messages.decode_payments(feed.stream, fields).select(
        "transaction_id",
        "message_id",
        "broker_time",
        "user_id",
        "amount",
        "timestamp_utc",
    )
    # Full payment rows bypass the state store and are matched to state rows by id in each batch.
    union_df = _track_earliest_arrivals(payments).unionByName(
        payments, allowMissingColumns=True
    )

    def write_batch(batch: DataFrame, load_id: str) -> None:
        # This column is null for a payment row, so it sorts just before its matching state row.
        seen_before = col("seen_before")
        earliest_df = arrivals.deduplicate_messages(
            batch, [F.max(seen_before).alias("supersedes")]
        )
        new_payments = earliest_df.filter(seen_before.isNull()).drop("seen_before")
        datasets.append_load(new_payments, output, load_id)

    storage.make_folder(spark, output)
    feed.run(foreach_batch(union_df, write_batch, checkpoint).outputMode("update"))
    schema = payments.withColumn("supersedes", lit(False)).schema
    stored_df = datasets.read_dataset(spark, output, schema)
    in_order = stored_df.filter("supersedes").isEmpty()
    return (stored_df if in_order else arrivals.deduplicate_messages(stored_df)).select(
        *payments.columns
    )


def _track_earliest_arrivals(payments: DataFrame) -> DataFrame:
    """Return the earliest arrival so far and a ``seen_before`` flag for each id in a batch."""
    # In a streaming query, current_timestamp() is the batch timestamp and is stable across retries.
    batch_time = current_timestamp()
    return (
        payments.dropna(subset="transaction_id")
        .withColumns({"arrival": struct(*arrivals.ARRIVAL_ORDER), "batch": batch_time})
        .groupBy("transaction_id")
        .agg(F.min("arrival").alias("arrival"), F.min("batch").alias("batch"))
        .select(
            "transaction_id",
            "arrival.*",
            (col("batch") != batch_time).alias("seen_before"),
        )
    )
