"""Helpers for reading and idempotently writing Parquet datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from swipewatch.sources import storage
from swipewatch.sources.tables import to_struct_type, create_small_df

LOAD_COLUMN = "load_id"

# In a full overwrite, even a partition that is small in bytes may get this many writer tasks.
WRITERS_PER_FOLDER = 4


def read_dataset(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a possibly empty Parquet dataset, selecting the columns of ``schema`` in order."""
    struct_type = to_struct_type(schema)
    return spark.read.schema(struct_type).parquet(path).select(*struct_type.names)


def create_dataset(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` with few files per partition and read them back. ``path`` must not exist."""
    _repartition_for_write(rows, partition_by).write.partitionBy(*partition_by).parquet(
        path
    )
    return read_dataset(rows.sparkSession, path, rows.schema)


def replace_dataset(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire dataset with ``rows`` and read it back."""
    _overwrite(
        _repartition_for_write(rows, partition_by, WRITERS_PER_FOLDER),
        path,
        partition_by,
        "static",
    )
    return read_dataset(rows.sparkSession, path, rows.schema)


def replace_partition(
    rows: DataFrame, path: str, partition_column: str, value: object
) -> DataFrame:
    """Overwrite the partition ``partition_column=value`` with ``rows`` and read it back.

    Other partitions are untouched. The new files are staged and swapped in on commit, so a failed
    job leaves the old ones in place and ``rows`` may be derived from the partition they replace.
    """
    spark = rows.sparkSession
    partition_path = f"{path}/{partition_column}={value}"
    partition_df = rows.drop(partition_column)
    if partition_df.isEmpty():
        # Dynamic overwrite infers partitions from the data, so empty input would replace nothing.
        _overwrite(
            create_small_df(spark, [], partition_df.schema),
            partition_path,
            (),
            "static",
        )
    else:
        _overwrite(
            partition_df.withColumn(partition_column, lit(value)),
            path,
            [partition_column],
            "dynamic",
        )
    return read_dataset(spark, partition_path, partition_df.schema).withColumn(
        partition_column, lit(value)
    )


def append_load(
    rows: DataFrame,
    path: str,
    load_id: str,
    partition_by: Sequence[str] = (),
    few_files: bool = True,
) -> None:
    """Append a load idempotently. Rerunning a load overwrites only that load's files.

    Files are written to a ``load_id=<id>`` subpartition of each partition the load has rows for.
    If ``few_files`` is false, the shuffle is skipped and each task writes a file per partition.
    """
    output_df = _repartition_for_write(rows, partition_by) if few_files else rows
    with_load_id = output_df.withColumn(LOAD_COLUMN, lit(load_id))
    _overwrite(with_load_id, path, [*partition_by, LOAD_COLUMN], "dynamic")


def load_folders(
    spark: SparkSession, path: str, load_id: str, partition_by: Sequence[str] = ()
) -> list[str]:
    """List the partition folders that :func:`append_load` wrote for ``load_id``."""
    partition_globs = [f"{column}=*" for column in partition_by]
    return storage.glob_paths(
        spark, "/".join([path, *partition_globs, f"{LOAD_COLUMN}={load_id}"])
    )


def _repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str], num_writers: int = 1
) -> DataFrame:
    """Rebalance by partition columns to avoid small files; Spark splits oversized partitions."""
    if not partition_by:
        return rows
    salted = rows.withColumn("_writer", spark_partition_id() % num_writers)
    return salted.hint("rebalance", *partition_by, "_writer").drop("_writer")


def _overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", mode)
    writer.partitionBy(*partition_by).parquet(path)
