"""Table schemas and I/O helpers. Timestamps are timezone-naive UTC, except ``event_time``."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.sources import storage

_PAYMENT_SCHEMA = (
    "transaction_id string, user_id string, amount double, currency string, country string, "
    "type string, merchant string"
)
_PREDICTED_COUNTS_TYPE = "struct<predicted_non_fraud: bigint, predicted_fraud: bigint>"
MESSAGE_SCHEMA = (
    "message_id bigint, message_key string, value binary, broker_time timestamp_ntz"
)

# Output of both streaming and backfill. message_id is null for payments with no source message.
LANDED_SCHEMA = (
    f"message_id bigint, {_PAYMENT_SCHEMA}, timestamp_utc timestamp_ntz, event_time timestamp_ntz, "
    "event_date date, amount_usd double, is_high_value int, is_foreign_tx int, tx_count_5s bigint, "
    "is_rapid_tx int, avg_amount_user double, std_amount_user double, merchant_count_user bigint, "
    "is_new_merchant int, is_amount_anomaly int, flag_score int, is_fraudulent int"
)

SCHEMAS = {
    "card_transactions": f"{_PAYMENT_SCHEMA}, timestamp_ts timestamp_ntz",
    "tx_messages": MESSAGE_SCHEMA,
    "legacy_messages": MESSAGE_SCHEMA,
    "landed_features": (
        f"{_PAYMENT_SCHEMA}, event_time timestamp_ntz, event_date date, is_high_value int, "
        "is_foreign_tx int, is_rapid_tx int, is_new_merchant int, is_amount_anomaly int, "
        "avg_amount_user double, std_amount_user double, is_fraudulent int"
    ),
    "stored_predictions": (
        "transaction_id string, predicted_fraud int, fraud_probability double, "
        "inference_timestamp int, run_date date"
    ),
    "holdout_scores": "transaction_id string, model_id bigint, label int, score double",
    "tracking_runs": (
        "run_id string, experiment string, run_name string, status string, lifecycle string, "
        "start_time timestamp_ntz, end_time timestamp_ntz"
    ),
    "run_entries": (
        "run_id string, kind string, entry_key string, text_value string, number_value double, "
        "logged_at timestamp_ntz"
    ),
    "confusion_matrices": (
        "run_id string, model_id bigint, "
        f"confusion_matrix struct<actual_non_fraud: {_PREDICTED_COUNTS_TYPE}, actual_fraud: {_PREDICTED_COUNTS_TYPE}>"
    ),
    "notices": "subject string, body string, recorded_at timestamp_ntz",
    "fx_rates": "currency string, rate double",
    "model_versions": (
        "model_id bigint, model_name string, model_version int, stage string, run_id string, "
        "intercept double, feature_names array<string>, weights array<double>"
    ),
    "tree_nodes": (
        "node_id bigint, model_id bigint, tree_no int, node_no int, feature string, "
        "node_value double, left_no int, right_no int, null_left boolean"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path in ``data_dir``, which may be a single file or a folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a job to infer it from Parquet footers."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_table_or_empty(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table does not exist yet."""
    if storage.exists(spark, table_path(data_dir, table_name)):
        return read_table(spark, data_dir, table_name)
    return create_small_df(spark, [], SCHEMAS[table_name])


def append_rows(
    spark: SparkSession, data_dir: str, table_name: str, rows: Sequence[Sequence]
) -> None:
    """Append a small number of rows to the table as a single file."""
    df = create_small_df(spark, rows, SCHEMAS[table_name]).coalesce(1)
    df.write.mode("append").parquet(table_path(data_dir, table_name))


def to_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so reading it starts no Python worker."""
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
