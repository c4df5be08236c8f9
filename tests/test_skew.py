"""Tests for skew handling: hot keys produce correct results and partitions stay balanced."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from swipewatch.functions import clock
from swipewatch.operators import ordering, risk, skew, splits, velocity
from swipewatch.operators.currency import DollarRates
from swipewatch.session import sql_settings
from swipewatch.sources.tables import create_small_df
from tests.support import get_executed_plan, collect_sorted

NUM_ROWS = 6_000
NUM_PARTITIONS = 24

# SQL expressions for the skewed third of the payments: (user, merchant, epoch microseconds).
SKEW_SCENARIOS = {
    "one user": ("'hot'", "string(id % 500)", "id * 100000000"),
    "no user": ("null", "'m'", "id * 1000"),
    "one second": ("'hot'", "string(id % 500)", "id"),
    "copies": ("'hot'", "'m'", "0"),
}

OPERATORS = {
    "five flags": lambda df: risk.with_five_flags(
        df, "time", DollarRates.default(df.sparkSession)
    ),
    "fixed": lambda df: velocity.with_fixed_window_count(df, "time", 5, "n"),
    "peak": lambda df: velocity.with_peak_count(df, "time", 5),
    "rolling": lambda df: velocity.with_rolling_count(df, "time", 300, "n"),
    "stratified": lambda df: splits.with_stratified_split(df, "label"),
}


@pytest.fixture
def wide(strained):
    with sql_settings(strained, {"spark.sql.shuffle.partitions": str(NUM_PARTITIONS)}):
        yield strained


def generate_skewed_payments(spark, scenario):
    user, merchant, micros = SKEW_SCENARIOS[scenario]
    return spark.range(0, NUM_ROWS, 1, NUM_PARTITIONS).select(
        expr(f"if(id % 3 = 0, {user}, string(id % 1000))").alias("user_id"),
        expr(f"if(id % 3 = 0, {merchant}, string(id % 7))").alias("merchant"),
        clock.from_epoch(
            expr(f"if(id % 3 = 0, {micros}, id * 1000000)"), "MICROSECOND"
        ).alias("time"),
        *map(
            expr, ["1D AS amount", "'EUR' AS currency", "'SG' AS country", "0 AS label"]
        ),
    )


def generate_skewed_key_rows(spark):
    """Generate rows with 1/3 on one hot key, 1/6 on null, and half of each in ``part = 'big'``."""
    return spark.range(0, 900, 1, 6).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 1000 WHEN id % 6 > 1 THEN id % 50 END AS key",
        "CASE WHEN id % 4 < 2 THEN 'big' WHEN id % 5 > 0 THEN string(id % 11) END AS part",
    )


@pytest.mark.parametrize("crowd", SKEW_SCENARIOS)
@pytest.mark.parametrize("operator", OPERATORS)
def test_skewed_rows_are_spread_across_partitions(wide, operator, crowd):
    result_df = OPERATORS[operator](generate_skewed_payments(wide, crowd))
    partition_sizes = Counter(
        result_df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    assert partition_sizes.total() == NUM_ROWS
    assert max(partition_sizes.values()) < NUM_ROWS / 6


def test_only_frequent_keys_are_detected_as_hot(strained):
    df = generate_skewed_key_rows(strained)
    is_hot_key, is_hot_id = skew.detect_hot_keys(df, ["key"], ["id"])
    assert collect_sorted(df.filter(is_hot_key).select("key").distinct()) == [
        (None,),
        (1000,),
    ]
    assert is_hot_id is None


def test_detects_hot_key_from_sample(spark):
    df = spark.range(1_500_000).selectExpr("if(id % 3 = 0, -1, id % 100) AS key")
    (is_hot_key,) = skew.detect_hot_keys(df, ["key"])
    assert collect_sorted(df.filter(is_hot_key).distinct()) == [(-1,)]


@pytest.mark.parametrize("remembered", [1, 3, skew.MAX_HOT_GROUPS])
def test_group_aggregates_match_window_functions_for_any_hot_key_limit(
    strained, monkeypatch, remembered
):
    monkeypatch.setattr(skew, "MAX_HOT_GROUPS", remembered)
    df = generate_skewed_key_rows(strained)
    subgroup_aggs = {("part",): {"size": F.count("*")}}
    result_df = skew.with_group_aggregates(
        df, ["key"], {"total": F.sum("id")}, subgroup_aggs
    )
    expected_df = df.selectExpr(
        "id",
        "if(key IS NULL, null, sum(id) OVER (PARTITION BY key))",
        "if(key IS NULL OR part IS NULL, null, count(*) OVER (PARTITION BY key, part))",
    )
    assert collect_sorted(result_df, "id", "total", "size") == collect_sorted(
        expected_df
    )


def test_non_skewed_rows_are_shuffled_once_for_all_grouping_levels(spark):
    subgroup_aggs = {
        ("part",): {"size": F.count("*")},
        ("id",): {"copies": F.count("*")},
    }
    result_df = skew.with_group_aggregates(
        generate_skewed_key_rows(spark), ["key"], {"total": F.sum("id")}, subgroup_aggs
    )
    assert get_executed_plan(result_df).count("Exchange") == 1


@pytest.mark.parametrize(
    "key", ["id % 5000", "-1"], ids=["ordinary groups", "one hot group"]
)
def test_subgroup_aggregates_limit_partition_size_for_compressible_data(spark, key):
    df = spark.range(1_000_000).selectExpr(f"{key} AS key", "id % 500 AS part")
    subgroup_aggs = {("part",): {"size": F.count("*")}}
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    ):
        result_df = skew.with_group_aggregates(
            df, ["key"], {"total": F.count("*")}, subgroup_aggs
        )
        counts_df = result_df.groupBy(spark_partition_id()).agg(
            count_if(expr("size <= total"))
        )
        partition_sizes = [count for _, count in counts_df.collect()]
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) < 350_000


def test_lookup_matches_left_join_with_mismatched_key_types(strained):
    df = generate_skewed_key_rows(strained)
    lookup_df = create_small_df(
        strained, [(1000, "a"), (4, "b"), (None, "c")], "key int, name string"
    )
    expected = collect_sorted(df.join(lookup_df, "key", "left"), "id", "name")
    assert (
        collect_sorted(skew.look_up(df, lookup_df, ["key"]), "id", "name") == expected
    )


@pytest.mark.parametrize(
    ("max_rows", "join"), [(50, "BroadcastHashJoin"), (49, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_row_limit(spark, max_rows, join):
    lookup_df = spark.range(50).withColumn("twice", 2 * col("id"))
    joined_df = skew.look_up_with_broadcast(
        spark.range(49, 51), lookup_df, ["id"], max_rows
    )
    assert join in get_executed_plan(joined_df)
    assert collect_sorted(joined_df) == [(49, 98), (50, None)]


@pytest.mark.parametrize("broadcast_totals", [0, ordering.MAX_BROADCAST_TOTALS])
def test_positions_and_running_aggregates_match_window_functions(
    strained, monkeypatch, broadcast_totals
):
    monkeypatch.setattr(ordering, "MAX_BROADCAST_TOTALS", broadcast_totals)
    df = generate_skewed_key_rows(strained)
    order_by = [desc("id")]
    group_window = Window.partitionBy("part")
    preceding_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )

    numbered_df = ordering.with_positions(df, ["part"], order_by)
    position_cols = row_number().over(group_window.orderBy(*order_by)), F.count(
        "*"
    ).over(group_window)
    assert collect_sorted(
        numbered_df, "id", "position", "group_size"
    ) == collect_sorted(df, "id", *position_cols)

    running_sum_df = ordering.with_running_sums(df, ["part"], order_by, ["key"])
    sum_cols = coalesce(F.sum("key").over(preceding_window), lit(0)), F.sum("key").over(
        group_window
    )
    assert collect_sorted(
        running_sum_df, "id", "key_before", "key_total"
    ) == collect_sorted(df, "id", *sum_cols)

    running_max_df = ordering.with_running_max(df, ["part"], order_by, "key")
    assert collect_sorted(running_max_df, "id", "key_before") == collect_sorted(
        df, "id", F.max("key").over(preceding_window)
    )
