"""Data quality checks for required columns, empty inputs, nulls and duplicates."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    struct,
)

log = logging.getLogger(__name__)

# Payments with a null in any of these fields cannot be used for training.
REQUIRED_FIELDS = ("transaction_id", "user_id", "amount", "timestamp_ts")


def missing_columns(rows: DataFrame, required: Sequence[str]) -> list[str]:
    """Return required columns missing from ``rows``, in the order given. Case-sensitive."""
    present = set(rows.columns)
    return [name for name in required if name not in present]


def require_columns(rows: DataFrame, required: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any missing required columns."""
    if missing := missing_columns(rows, required):
        raise ValueError(f"The input lacks these columns: {', '.join(missing)}")


def require_rows(rows: DataFrame, name: str) -> None:
    """Raise a ``ValueError`` if the named input is empty."""
    if rows.isEmpty():
        raise ValueError(f"The input is empty: {name}")


def log_schema(rows: DataFrame, title: str) -> None:
    """Log the DataFrame's schema."""
    log.info("%s\n%s", title, rows.schema.treeString())


def log_preview(rows: DataFrame, title: str, count: int = 5) -> None:
    """Log the first ``count`` rows untruncated. Nothing is fetched if INFO logging is disabled."""
    if not log.isEnabledFor(logging.INFO):
        return
    lines = [" | ".join(map(str, row)) for row in (rows.columns, *rows.take(count))]
    log.info("%s\n%s", title, "\n".join(lines))


def filter_complete_payments(payments: DataFrame) -> DataFrame:
    """Return payments with no nulls in :data:`REQUIRED_FIELDS`."""
    return payments.dropna(subset=list(REQUIRED_FIELDS))


def count_missing_field_patterns(payments: DataFrame) -> DataFrame:
    """Count payments per pattern of null required fields. ``kept`` marks the one with no nulls."""
    flag_names = ("no_transaction_id", "no_user_id", "no_amount", "no_timestamp")
    null_flags = [
        col(field).isNull().alias(name)
        for field, name in zip(REQUIRED_FIELDS, flag_names)
    ]
    patterns = payments.groupBy(*null_flags).agg(F.count("*").alias("row_count"))
    # An unpartitioned window is safe because there are at most 16 patterns.
    row_share = col("row_count") / F.sum("row_count").over(Window.partitionBy())
    return patterns.withColumns(
        {"row_share": row_share, "kept": ~greatest(*flag_names)}
    )


def count_nulls(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` and ``null_count`` per group and non-grouping column in one pass."""
    null_counts = [
        struct(
            lit(name).alias("column_name"), count_if(isnull(name)).alias("null_count")
        )
        for name in rows.columns
        if name not in by
    ]
    return (
        rows.groupBy(*by)
        .agg(F.count("*").alias("row_count"), array(*null_counts).alias("_counts"))
        .select(*by, "row_count", inline("_counts"))
        .select(*by, "column_name", "row_count", "null_count")
    )


def find_duplicate_payments(landed: DataFrame) -> DataFrame:
    """Return one row per duplicated transaction ID, flagging conflicting amounts and labels."""
    distinct_row_counts = (
        landed.filter(col("transaction_id").isNotNull())
        .groupBy(*landed.columns)
        .agg(F.count("*").alias("copies"))
    )
    conflicts = [
        coalesce(F.min(column) != F.max(column), lit(False)).alias(name)
        for name, column in (
            ("amount_conflict", "amount"),
            ("label_conflict", "is_fraudulent"),
        )
    ]
    return (
        distinct_row_counts.groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("copies"), F.count("*").alias("variants"), *conflicts
        )
        .filter(col("copies") > 1)
    )
