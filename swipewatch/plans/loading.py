"""Batch jobs that load payments and messages into stored datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructType

from swipewatch.functions.rules import FIVE_FLAG_RULES, RiskRules
from swipewatch.operators import risk
from swipewatch.operators.arrivals import LOCAL_PAYMENT_COLUMNS, with_local_payment
from swipewatch.operators.currency import DollarRates
from swipewatch.sources import datasets, messages, storage
from swipewatch.sources.tables import LANDED_SCHEMA, to_struct_type

# A streaming load id consists of the query UUID and the micro-batch id.
_STREAMING_LOAD_ID_PATTERN = r"^([0-9a-f-]{36})-(\d+)$"


def backfill(
    payments: DataFrame,
    rates: DollarRates,
    output_path: str,
    rules: RiskRules = FIVE_FLAG_RULES,
) -> DataFrame:
    """Flag and label stored payments in one batch, and overwrite the landed dataset with them.

    The output is partitioned like a streaming load, so the stream can append to it afterwards.
    """
    renamed = payments.withColumnRenamed("timestamp_ts", "timestamp_utc")
    flagged = risk.with_five_flags(renamed, "timestamp_utc", rates, rules)
    backfill_df = (
        risk.with_local_time(flagged, "timestamp_utc")
        .to(to_struct_type(LANDED_SCHEMA))
        .withColumn(datasets.LOAD_COLUMN, lit("backfill"))
    )
    stored = datasets.replace_dataset(
        backfill_df, output_path, ["event_date", datasets.LOAD_COLUMN]
    )
    return stored.drop(datasets.LOAD_COLUMN)


def compact_loads(spark: SparkSession, landed_path: str, output_path: str) -> DataFrame:
    """Compact the landed dataset into a new directory, merging each date's loads into one.

    A stream adds a partition per micro-batch and date, which slows down reads over time. Stop the
    stream, compact, then resume from its checkpoint with ``output_path`` as the sink. Its latest
    load is kept separate, so replaying that batch still overwrites its own files. ``landed_path``
    is not modified.
    """
    schema = StructType([*to_struct_type(LANDED_SCHEMA)]).add(
        datasets.LOAD_COLUMN, "string"
    )
    df = datasets.read_dataset(spark, landed_path, schema)
    load_id = col(datasets.LOAD_COLUMN)
    query_id, batch_id = (
        regexp_extract(load_id, _STREAMING_LOAD_ID_PATTERN, group) for group in (1, 2)
    )
    by_query = df.filter(load_id.rlike(_STREAMING_LOAD_ID_PATTERN)).groupBy(query_id)
    latest_load_ids = [
        latest_id
        for _, latest_id in by_query.agg(
            max_by(load_id, batch_id.cast("long"))
        ).collect()
    ]
    compacted_load_id = when(load_id.isin(latest_load_ids), load_id).otherwise(
        "compacted"
    )
    return datasets.create_dataset(
        df.withColumn(datasets.LOAD_COLUMN, compacted_load_id),
        output_path,
        ["event_date", datasets.LOAD_COLUMN],
    ).drop(datasets.LOAD_COLUMN)


def unify_layouts(current: DataFrame, legacy: DataFrame, output_path: str) -> DataFrame:
    """Write current and legacy messages as payments with one schema, tagged by ``layout``."""
    current_payments = messages.decode_payments(current).select(
        lit("current").alias("layout"),
        "message_id",
        *messages.PAYMENT_FIELDS,
        col("timestamp_utc").alias("paid_at"),
    )
    legacy_payments = messages.decode_legacy_payments(legacy).select(
        lit("legacy").alias("layout"),
        "message_id",
        *messages.LEGACY_FIELDS,
        col("timestamp_ts").alias("paid_at"),
    )
    return datasets.replace_dataset(
        current_payments.unionByName(legacy_payments, allowMissingColumns=True),
        output_path,
    )


def load_by_arrival_day(raw_messages: DataFrame, output_path: str) -> DataFrame:
    """Append each arrival day's messages as one load, partitioned by local payment date.

    ``raw_messages`` must contain complete days. Late-arriving payments go to their event date's
    partition, and reloading a day overwrites its previous load. Returns the full dataset, including
    ``load_id``.
    """
    spark = raw_messages.sparkSession
    arrival_day = col("broker_time").cast("date").alias("arrival_day")
    decoded = with_local_payment(raw_messages).select(
        *LOCAL_PAYMENT_COLUMNS, arrival_day
    )
    payment_schema = decoded.drop("arrival_day").schema
    storage.make_folder(spark, output_path)
    with storage.scratch_folder(spark, "arrivals") as staging_path:
        # Stage the decoded payments by arrival day, so each load reads only its own partition.
        decoded.write.mode("append").partitionBy("arrival_day").parquet(staging_path)
        for partition_path in storage.glob_paths(
            spark, f"{staging_path}/arrival_day=*"
        ):
            payments = datasets.read_dataset(spark, partition_path, payment_schema)
            datasets.append_load(
                payments, output_path, partition_path.rpartition("=")[2], ["event_date"]
            )
    schema = StructType([*payment_schema]).add(datasets.LOAD_COLUMN, "date")
    return datasets.read_dataset(spark, output_path, schema)


def store_with_row_index(df: DataFrame, output_path: str) -> DataFrame:
    """Write ``df`` with a unique ``row_index``, which is only stable once written."""
    indexed = df.select(monotonically_increasing_id().alias("row_index"), "*")
    return datasets.replace_dataset(indexed, output_path)


def check_storage(spark: SparkSession, path: str, row_count: int) -> DataFrame:
    """Write ``row_count`` ids from 0, overwrite with ids from 1, and return read-back statistics."""
    datasets.replace_dataset(spark.range(row_count), path)
    return datasets.replace_dataset(spark.range(1, row_count + 1), path).agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("distinct_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
