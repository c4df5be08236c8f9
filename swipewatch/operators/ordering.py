"""Row numbers and running aggregates for groups that are too large for one task.

A window partitioned by model, label or experiment would sort each group in a single task. Instead,
rows are range-partitioned into similar sizes, and each partition is processed independently and
offset by the totals of the preceding ones. Tasks share only one total per group and partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from swipewatch.functions.arithmetic import alias_columns
from swipewatch.operators.skew import look_up_with_broadcast, get_shuffle_partitions
from swipewatch.sources.storage import checkpoint_reliably

# Maximum number of partition totals to broadcast. Each holds only a few numeric values.
MAX_BROADCAST_TOTALS = 200_000

SortOrder = Sequence[Column | str]


def with_positions(rows: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Add ``position``, the 1-based row number by ``order`` in each group, and ``group_size``."""
    # Set the partition count, or Spark would coalesce partitions of identical rows as too small.
    partitioned_df = rows.repartitionByRange(get_shuffle_partitions(rows), *by, *order)
    # These IDs are consecutive within a partition, which avoids a second shuffle.
    row_id = monotonically_increasing_id()
    numbered_df = _materialize_ranges(
        partitioned_df.sortWithinPartitions(*by, *order).withColumn("_serial", row_id)
    )
    partition_stats = numbered_df.groupBy("_range", *by).agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    group_window = Window.partitionBy(*by)
    preceding_row_count = F.sum("_rows").over(group_window.orderBy("_range")) - col(
        "_rows"
    )
    offsets = {
        "_shift": preceding_row_count - col("_first") + 1,
        "group_size": F.sum("_rows").over(group_window),
    }
    return _join_ranges(numbered_df, partition_stats, by, offsets).select(
        *rows.columns, (col("_serial") + col("_shift")).alias("position"), "group_size"
    )


def with_running_sums(
    rows: DataFrame, by: Sequence[str], order: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """For each column, add ``<name>_before``, the sum of preceding rows, and ``<name>_total``.

    ``order`` must be unique within a group, so aggregate tied rows first.
    """

    def null_safe_add(left: Column, right: Column) -> Column:
        return coalesce(left, lit(0)) + coalesce(right, lit(0))

    return _with_running_aggregate(rows, by, order, columns, F.sum, null_safe_add)


def with_running_max(
    rows: DataFrame, by: Sequence[str], order: SortOrder, column: str
) -> DataFrame:
    """Add ``<column>_before``, the maximum over preceding rows. ``order`` must be unique."""
    return _with_running_aggregate(rows, by, order, [column], F.max, greatest).drop(
        f"{column}_total"
    )


def _with_running_aggregate(
    rows: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    columns: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned_df = _materialize_ranges(rows.repartitionByRange(*by, *order))
    partition_stats = partitioned_df.groupBy("_range", *by).agg(
        *[aggregate(name).alias(name) for name in columns]
    )
    group_window = Window.partitionBy(*by)
    preceding_partitions = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_window = Window.partitionBy("_range", *by).orderBy(*order)
    preceding_rows = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets, output_cols = {}, []
    for name in columns:
        offsets[f"_{name}_offset"] = aggregate(name).over(preceding_partitions)
        offsets[f"{name}_total"] = aggregate(name).over(group_window)
        running_value = combine(
            col(f"_{name}_offset"), aggregate(name).over(preceding_rows)
        )
        output_cols += [running_value.alias(f"{name}_before"), f"{name}_total"]
    return _join_ranges(partitioned_df, partition_stats, by, offsets).select(
        *rows.columns, *output_cols
    )


def _materialize_ranges(partitioned_df: DataFrame) -> DataFrame:
    """Add partition IDs and checkpoint, since sampled range bounds can change on recomputation."""
    return checkpoint_reliably(
        partitioned_df.withColumn("_range", spark_partition_id())
    )


def _join_ranges(
    rows: DataFrame,
    partition_stats: DataFrame,
    by: Sequence[str],
    offsets: dict[str, Column],
) -> DataFrame:
    # A struct join key also matches when a grouping value is null.
    join_key = struct("_range", *by).alias("_part")
    offsets_df = partition_stats.select(join_key, *alias_columns(offsets))
    return look_up_with_broadcast(
        rows.select("*", join_key), offsets_df, ["_part"], MAX_BROADCAST_TOTALS
    )
