"""Tests for idempotent dataset writes and shared storage configuration."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, raise_error

from swipewatch.plans import loading
from swipewatch.session import get_object_store_settings
from swipewatch.sources import datasets, storage
from swipewatch.sources.versions import DeltaTable, SnapshotTable
from tests.support import (
    make_current_message,
    get_file_mtimes,
    make_messages_df,
    collect_sorted,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def inject_failure(df):
    return df.withColumn("id", raise_error(concat(lit("lost "), "id")).cast("long"))


def test_replace_dataset_removes_stale_partitions(spark, folder):
    datasets.replace_dataset(
        spark.range(4).selectExpr("id", "id % 2 AS part"), folder, ["part"]
    )
    new_df = spark.range(1).selectExpr("id", "7L AS part")
    assert collect_sorted(datasets.replace_dataset(new_df, folder, ["part"])) == [
        (0, 7)
    ]


def test_large_partition_of_duplicates_is_written_by_multiple_tasks(strained, folder):
    df = strained.range(0, 800, 1, 8).selectExpr("'same' AS name", "1 AS part")
    assert len(datasets.replace_dataset(df, folder, ["part"]).inputFiles()) > 1


@pytest.mark.parametrize("size", [0, 1])
def test_replace_partition_leaves_other_partitions_unchanged(spark, folder, size):
    for day in (MONDAY, TUESDAY):
        datasets.replace_partition(spark.range(2), folder, "day", day)
    mtimes_before = get_file_mtimes(f"{folder}/day={MONDAY}")
    replaced_df = datasets.replace_partition(
        spark.range(5, 5 + size), folder, "day", TUESDAY
    )
    assert collect_sorted(replaced_df) == [(5, TUESDAY)] * size
    assert get_file_mtimes(f"{folder}/day={MONDAY}") == mtimes_before
    assert spark.read.parquet(folder).count() == 2 + size


def test_failed_overwrite_leaves_partition_unchanged(spark, folder):
    datasets.replace_partition(spark.range(2), folder, "day", MONDAY)
    with pytest.raises(PySparkException, match="lost"):
        datasets.replace_partition(
            inject_failure(spark.range(2)), folder, "day", MONDAY
        )
    assert collect_sorted(spark.read.parquet(folder)) == [(0, MONDAY), (1, MONDAY)]


def test_load_writes_late_rows_to_older_partitions_and_is_idempotent(spark, folder):
    seconds_per_day = 86_400
    first_df = make_messages_df(spark, [make_current_message(n) for n in range(20)])
    second_df = make_messages_df(
        spark,
        [make_current_message(0), make_current_message(seconds_per_day), b""],
        20,
        seconds_per_day,
    )
    for batch_df in (first_df, second_df, second_df):
        loaded_df = loading.load_by_arrival_day(batch_df, folder)
    assert collect_sorted(loaded_df.groupBy("event_date").count()) == [
        (None, 1),
        (date(2025, 3, 9), 21),
        (date(2025, 3, 10), 1),
    ]
    assert len(loaded_df.inputFiles()) == 4


def test_snapshot_table_updates_atomically_and_expires_old_versions(spark, folder):
    table = SnapshotTable(spark, folder, "id long", retention=2)
    assert (collect_sorted(table.read()), table.last_change()) == ([], None)
    for i in range(5):
        table.update(table.read().union(spark.range(i, i + 1)), f"load-{i}")
    with pytest.raises(PySparkException, match="lost"):
        table.update(inject_failure(table.read()), "load-5")
    assert (collect_sorted(table.read()), table.last_change()) == (
        [(n,) for n in range(5)],
        "load-4",
    )
    assert len(list(Path(folder).iterdir())) == 3


def create_counts_table(spark, path, **options):
    def merge_counts(df):
        return df.groupBy("id").agg(F.sum("times").alias("times"))

    return DeltaTable(spark, path, "id long, times long", merge_counts, **options)


def create_unit_counts_df(spark, num_ids):
    return spark.range(0, num_ids, 1, 1).selectExpr("id", "1L AS times")


def test_small_delta_write_is_incremental_and_idempotent(spark, folder):
    table = create_counts_table(spark, folder)
    table.add(create_unit_counts_df(spark, 1_000), "first")
    mtimes_before = get_file_mtimes(folder)
    with pytest.raises(PySparkException, match="lost"):
        table.add(inject_failure(create_unit_counts_df(spark, 2)), "second")
    for _ in range(2):
        table.add(create_unit_counts_df(spark, 2), "second")
    assert get_file_mtimes(folder).items() > mtimes_before.items()
    assert spark.read.parquet(*table.read().inputFiles()).count() == 1_002
    assert collect_sorted(table.read().groupBy("times").count()) == [(1, 998), (2, 2)]


def test_periodic_compaction_keeps_retained_snapshots_readable(spark, folder):
    table = create_counts_table(spark, folder, retention=3)
    snapshots = []
    for i in range(1, 20):
        table.add(create_unit_counts_df(spark, 1), f"load-{i}")
        snapshots.append(table.read())
        if i > 3:
            assert collect_sorted(snapshots[-4]) == [(0, i - 3)]
    assert len(snapshots[-1].inputFiles()) == 3
    assert len(list(Path(folder).iterdir())) == 10


def test_staging_folder_is_deleted_only_by_run_that_created_it(spark, folder):
    with storage.staging_folder(spark, folder, "own") as owned_path:
        assert storage.exists(spark, owned_path)
    with pytest.raises(KeyError), storage.staging_folder(spark, folder, "inherited"):
        raise KeyError
    with storage.staging_folder(spark, folder, "inherited") as inherited_path:
        pass
    assert storage.exists(spark, inherited_path) and not storage.exists(
        spark, owned_path
    )


def test_checkpoint_is_written_to_configured_folder(spark):
    checkpoint_dir = spark.conf.get(storage.CHECKPOINT_SETTING)
    mtimes_before = get_file_mtimes(checkpoint_dir)
    assert storage.checkpoint_reliably(spark.range(3)).count() == 3
    assert get_file_mtimes(checkpoint_dir).keys() > mtimes_before.keys()


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_folders_and_caches_are_cleaned_up_after_failure(spark):
    with pytest.raises(KeyError):
        with storage.scratch_folder(spark, "test") as path, storage.cached(
            spark.range(1)
        ) as df:
            assert storage.exists(spark, path) and df.is_cached
            raise KeyError
    assert not storage.exists(spark, path) and not df.is_cached


def test_object_store_settings_are_read_from_environment_and_exclude_credentials():
    # The endpoint and secret key are dummy values.
    environment = {
        "AWS_ENDPOINT_URL": "http://store.test:9000",
        "AWS_SECRET_ACCESS_KEY": "hush",
    }
    assert get_object_store_settings({}) == {}
    assert get_object_store_settings(environment) == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.test:9000",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
    }
