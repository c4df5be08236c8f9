"""Ingestion queries that load broker messages and stored payments into landing datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
)

from swipewatch.operators import arrivals
from swipewatch.plans import loading
from swipewatch.queries.common import (
    DECODED_LEGACY_PAYMENTS_SQL,
    DECODED_PAYMENTS_SQL,
    backlog,
    create_daily_feed,
    five_flags_sql,
    read_fx_rates,
)
from swipewatch.sources import messages
from swipewatch.sources.storage import create_unique_folder, checkpoint_reliably
from swipewatch.sources.tables import read_table
from swipewatch.streaming import landing, recovery


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored messages into typed payment columns, with nulls for malformed messages."""
    return arrivals.to_local_payments(read_table(spark, data_dir, "tx_messages"))


PARSED_MESSAGES_SQL = f"""
    SELECT * EXCLUDE (broker_time, value, well_formed),
           timestamp_utc + INTERVAL 8 HOUR AS event_time, event_time::DATE AS event_date
    FROM ({DECODED_PAYMENTS_SQL})"""


def stream_enrich_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages in daily micro-batches and write them with five risk flags and a fraud label.

    Flags are computed per user and arrival date. Every message, including late and malformed ones,
    is written exactly once, partitioned by local payment date.
    """
    work_dir = create_unique_folder(spark, "landing")
    feed = create_daily_feed(spark, data_dir, "tx_messages", work_dir)
    rates = read_fx_rates(spark, data_dir)
    return landing.land_with_risk(
        feed, rates, f"{work_dir}/landed", f"{work_dir}/checkpoint"
    )


DAILY_FLAGGED_MESSAGES_SQL = f"""
    SELECT * EXCLUDE (broker_time, value, well_formed)
    FROM ({five_flags_sql(DECODED_PAYMENTS_SQL, "timestamp_utc", "broker_time::DATE, user_id")})"""


def backfill_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the five risk flags and fraud label for all stored payments in a single batch.

    This rebuilds the landed dataset after a rule change, with baselines computed over each user's
    full history.
    """
    payments_df = read_table(spark, data_dir, "card_transactions")
    rates = read_fx_rates(spark, data_dir)
    output_dir = create_unique_folder(spark, "backfill")
    landed_df = loading.backfill(payments_df, rates, output_dir)
    return landed_df.drop("message_id").withColumnRenamed(
        "timestamp_utc", "timestamp_ts"
    )


FLAGGED_PAYMENTS_SQL = five_flags_sql("SELECT * FROM card_transactions", "timestamp_ts")


def land_legacy_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream legacy-schema messages into a dataset of typed payments.

    The output feeds the logistic model's feature preparation. The raw timestamp is also retained.
    """
    work_dir = create_unique_folder(spark, "legacy")
    feed = backlog(spark, data_dir, "legacy_messages")
    return landing.land_legacy_payments(
        feed, f"{work_dir}/payments", f"{work_dir}/checkpoint"
    )


LEGACY_PAYMENTS_SQL = f"""
    SELECT * EXCLUDE (broker_time, value, well_formed) FROM ({DECODED_LEGACY_PAYMENTS_SQL})"""


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into valid and invalid messages and return the invalid ones with reasons.

    Quarantined messages retain their raw payload so they can be repaired and replayed.
    """
    work_dir = create_unique_folder(spark, "quarantine")
    feed = backlog(spark, data_dir, "tx_messages")
    rejected_df = landing.quarantine_invalid_messages(
        feed, f"{work_dir}/accepted", f"{work_dir}/quarantine", f"{work_dir}/checkpoint"
    )
    payload_size = coalesce(octet_length("value"), lit(0)).cast("long")
    return rejected_df.select(
        "message_id", "broker_time", "reason", payload_size.alias("value_bytes")
    )


REJECTED_MESSAGES_SQL = f"""
    SELECT message_id, broker_time, coalesce(octet_length(value), 0) AS value_bytes,
           CASE WHEN value_bytes = 0 THEN 'empty'
                WHEN NOT well_formed THEN 'malformed'
                WHEN transaction_id IS NULL THEN 'no_transaction_id'
                WHEN user_id IS NULL THEN 'no_user_id'
                WHEN amount IS NULL THEN 'no_amount'
                WHEN timestamp_utc IS NULL THEN 'no_timestamp' END AS reason
    FROM ({DECODED_PAYMENTS_SQL}) WHERE reason IS NOT NULL"""


def unify_message_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union current-schema and legacy-schema messages and write them as one payments dataset.

    Rows are not deduplicated: a message ID is unique only within its ``layout``.
    """
    current_df = read_table(spark, data_dir, "tx_messages")
    legacy_df = read_table(spark, data_dir, "legacy_messages")
    return loading.unify_layouts(
        current_df, legacy_df, create_unique_folder(spark, "unified")
    )


UNIFIED_PAYMENTS_SQL = f"""
    SELECT 'current' AS layout, * EXCLUDE (broker_time, value, well_formed, timestamp_utc),
           timestamp_utc AS paid_at
    FROM ({DECODED_PAYMENTS_SQL})
    UNION ALL BY NAME
    SELECT 'legacy' AS layout, * EXCLUDE (timestamp_text, timestamp_ts), timestamp_ts AS paid_at
    FROM ({LEGACY_PAYMENTS_SQL})"""


def append_by_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load messages incrementally by arrival date and summarize the loads for each event date.

    Multiple loads for one event date mean that payments arrived late or after local midnight.
    """
    raw_df = read_table(spark, data_dir, "tx_messages")
    loaded_df = loading.load_by_arrival_day(
        raw_df, create_unique_folder(spark, "loads")
    )
    return loaded_df.groupBy("event_date").agg(
        count("*").alias("row_count"),
        count_distinct("load_id").alias("loads"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


LOADS_BY_EVENT_DATE_SQL = f"""
    SELECT event_time::DATE AS event_date, count(*) AS row_count,
           count(DISTINCT broker_time::DATE) AS loads,
           min(event_time) AS first_event, max(event_time) AS last_event
    FROM (SELECT *, timestamp_utc + INTERVAL 8 HOUR AS event_time FROM ({DECODED_PAYMENTS_SQL}))
    GROUP BY ALL"""


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each message's event-time lag with watermark delays of 10 seconds and 10 minutes.

    Lag is measured from ``frontier``, the maximum event time among messages that arrived strictly
    earlier. The share of late messages shows how much data each watermark could drop.
    """
    decoded_df = messages.decode_payments(
        read_table(spark, data_dir, "tx_messages"), fields=[]
    )
    timestamps_df = checkpoint_reliably(
        decoded_df.select("message_id", "broker_time", "timestamp_utc").dropna()
    )
    lag = col("lag_micros")
    late_flags = {"late_10s": lag > 10_000_000, "late_10m": lag > 600_000_000}
    return (
        arrivals.with_lag(timestamps_df, "timestamp_utc")
        .drop("broker_time")
        .withColumns(late_flags)
    )


MESSAGE_LAGS_SQL = f"""
    SELECT *, greatest(epoch_us(frontier) - epoch_us(timestamp_utc), 0) AS lag_micros,
           lag_micros > 10000000 AS late_10s, lag_micros > 600000000 AS late_10m
    FROM (SELECT message_id, timestamp_utc, max(timestamp_utc) OVER earlier AS frontier
          FROM ({DECODED_PAYMENTS_SQL}) WHERE timestamp_utc IS NOT NULL
          WINDOW earlier AS (ORDER BY epoch_us(broker_time)
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each message exactly once across a stream stop, crash and restart."""
    raw_df = read_table(spark, data_dir, "tx_messages")
    return recovery.run_recovery_drill(raw_df, create_unique_folder(spark, "drill"))


RECOVERED_MESSAGES_SQL = f"""
    SELECT message_id, transaction_id, user_id, amount,
           (timestamp_utc + INTERVAL 8 HOUR)::DATE AS event_date,
           broker_time::DATE = max(broker_time::DATE) OVER () AS after_restart
    FROM ({DECODED_PAYMENTS_SQL})"""


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream by transaction ID, keeping the first delivery.

    Redeliveries would otherwise inflate velocity counts. Rows without a transaction ID are dropped.
    """
    work_dir = create_unique_folder(spark, "deliveries")
    feed = backlog(spark, data_dir, "tx_messages")
    return landing.land_deduplicated_payments(
        feed, f"{work_dir}/first", f"{work_dir}/checkpoint"
    )


DEDUPLICATED_PAYMENTS_SQL = f"""
    SELECT transaction_id, message_id, broker_time, user_id, amount, timestamp_utc
    FROM ({DECODED_PAYMENTS_SQL}) WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY broker_time, message_id) = 1"""


def surrogate_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payments with a surrogate key that is unique even when IDs are null or duplicated."""
    payments_df = read_table(spark, data_dir, "card_transactions")
    selected_df = payments_df.select(
        "transaction_id", "user_id", "amount", "timestamp_ts"
    )
    return loading.store_with_row_index(
        selected_df, create_unique_folder(spark, "indexed")
    )


def storage_write_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that a dataset with the payments' row count can be written, overwritten and read."""
    row_count = read_table(spark, data_dir, "card_transactions").count()
    return loading.check_storage(
        spark, create_unique_folder(spark, "storage-check"), row_count
    )


STORAGE_CHECK_SQL = """
    SELECT count(*) AS row_count, count(*) AS distinct_ids,
           min(1)::BIGINT AS min_id, nullif(count(*), 0) AS max_id
    FROM card_transactions"""
