"""Skew-aware joins and per-group aggregates.

A payment aggregator, a missing user id or a burst of redelivered duplicates can put much of the
data under one key. Aggregating such a key is safe thanks to map-side partial aggregation, but
joining the result back or windowing over the key sends all of its rows to one task.

To avoid this, a lightweight job first detects *hot keys* from a sample of the key columns. Rows
with other keys are shuffled once and aggregated with window functions. Hot-key rows are
checkpointed to shared storage and aggregated separately, then joined to the result with a salted or
broadcast join so they stay distributed. The input is read at most three times. Sampling only
selects the execution path: both paths keep every row and produce exact aggregates.

The sample also estimates the row count. When rows are sorted for multiple grouping levels, that
estimate sets the partition count, so per-task memory does not grow with the input.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from swipewatch.functions.arithmetic import all_not_null, alias_columns
from swipewatch.sources.storage import checkpoint_reliably

# Approximate row count above which a key is considered hot.
HOT_KEY_ROWS_SETTING = "spark.swipewatch.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Expected number of sampled rows for a key right at the hot threshold.
SAMPLES_PER_HOT_KEY = 50

# Caps how many hot groups are collected and broadcast. Only the largest are kept.
MAX_HOT_GROUPS = 10_000

# Target rows per task when sorting for multiple grouping levels.
SORTED_ROWS_PER_TASK = 250_000

Keys = Sequence[str]
Aggregates = Mapping[str, Column]
Transform = Callable[[DataFrame], DataFrame]


def fits_in_one_partition(rows: DataFrame) -> bool:
    """Return whether plan statistics show that the input is small enough for a single task."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    return size_bytes <= rows.sparkSession._jconf.filesOpenCostInBytes()


def detect_hot_keys(rows: DataFrame, *groupings: Keys) -> list[Column | None]:
    """Return a hot-key predicate for each grouping, or None for a grouping without hot keys."""
    return list(
        map(
            _hot_key_condition,
            groupings,
            _estimate_hot_key_sizes(rows, groupings, MAX_HOT_GROUPS),
        )
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``rows``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Keys, hot: Column | None
) -> DataFrame:
    """Left-join a table of any size with one row per key, salting the keys that match ``hot``.

    ``hot`` comes from :func:`detect_hot_keys`. The salt is derived from the source partition id,
    so it is stable across task retries. The table's row for a hot key is replicated for each salt.
    """
    value_cols = [name for name in table.columns if name not in keys]
    if hot is None:
        return rows.join(table, list(keys), "left").select(*rows.columns, *value_cols)
    num_salts = when(hot, get_shuffle_partitions(rows)).otherwise(1)
    salted = rows.withColumn("_lane", spark_partition_id() % num_salts)
    # Hot keys are matched by hash, which is type-dependent, so the key types must agree.
    aligned = table.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    replicated = aligned.withColumn("_lane", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_lane"], "left").select(
        *rows.columns, *value_cols
    )


def look_up(rows: DataFrame, table: DataFrame, keys: Keys) -> DataFrame:
    """Left-join a table of any size with one row per key, salting the hot keys of ``rows``."""
    return salted_join(rows, table, keys, *detect_hot_keys(rows, keys))


def look_up_with_broadcast(
    rows: DataFrame, table: DataFrame, keys: Keys, max_rows: int
) -> DataFrame:
    """Like :func:`look_up`, but broadcast the table if it has at most ``max_rows`` rows."""
    head = table.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return look_up(rows, table.hint("merge"), keys)
    lookup_df = table.sparkSession.createDataFrame(head, table.schema)
    return salted_join(rows, broadcast(lookup_df), keys, hot=None)


def with_group_aggregates(
    rows: DataFrame,
    keys: Keys,
    aggregates: Aggregates,
    finer: Mapping[tuple[str, ...], Aggregates] | None = None,
) -> DataFrame:
    """Add per-group ``aggregates`` to each row; they are null if any grouping key is null.

    ``finer`` maps additional grouping columns to the aggregates for those subgroups. Rows without
    a hot key are still shuffled only once.
    """
    levels = {tuple(keys): aggregates} | {
        (*keys, *subkeys): aggs for subkeys, aggs in (finer or {}).items()
    }
    # The empty grouping covers all rows, so it estimates the total row count.
    total_size, *sizes = _estimate_hot_key_sizes(
        rows, [(), *levels], MAX_HOT_GROUPS + 1
    )
    hot_conditions = dict(zip(levels, map(_hot_key_condition, levels, sizes)))
    is_hot = hot_conditions[tuple(keys)]
    hot_row_count = sum(sizes[0].values())

    non_hot_df = rows if is_hot is None else rows.filter(~is_hot)
    if finer:
        non_hot_df = _repartition_for_sort(
            non_hot_df, keys, sum(total_size.values()) - hot_row_count
        )
    non_hot_df = _with_window_aggregates(non_hot_df, levels)
    if is_hot is None:
        return non_hot_df

    hot_df = enriched = checkpoint_reliably(rows.filter(is_hot))
    # Apply the windows before the joins, so rows are sorted while they are still narrow.
    window_levels = [level for level in sorted(levels) if hot_conditions[level] is None]
    while window_levels:
        # Partitioning by a coarse level also satisfies the finer levels nested within it.
        coarse_level = window_levels[0]
        nested_levels = {
            level: levels[level]
            for level in window_levels
            if set(coarse_level) <= set(level)
        }
        enriched = _with_window_aggregates(
            _repartition_for_sort(enriched, coarse_level, hot_row_count), nested_levels
        )
        window_levels = [level for level in window_levels if level not in nested_levels]
    for level in sorted(levels)[1:]:
        if hot_conditions[level] is not None:
            subgroup_aggs = hot_df.groupBy(*level).agg(*alias_columns(levels[level]))
            enriched = salted_join(
                enriched, subgroup_aggs, level, hot_conditions[level]
            )
    hot_group_aggs = hot_df.groupBy(*keys).agg(*alias_columns(aggregates))
    return non_hot_df.unionByName(
        enriched.join(broadcast(hot_group_aggs), list(keys), "left")
    )


def with_step_aggregates(
    rows: DataFrame,
    keys: Keys,
    step_col: str,
    transform_rows: Transform,
    transform_steps: Transform,
) -> DataFrame:
    """Add aggregates that depend on a row's group and its ``step_col``, such as its epoch second.

    ``transform_rows`` adds them to rows without a hot key. ``transform_steps`` adds the same
    columns to hot groups, pre-aggregated to one row per step with the row count in ``copies``.
    """
    is_hot, is_hot_step = detect_hot_keys(rows, keys, [*keys, step_col])
    if is_hot is None:
        return transform_rows(rows)
    hot_df = checkpoint_reliably(rows.filter(is_hot))
    step_aggs = transform_steps(
        hot_df.groupBy(*keys, step_col).agg(F.count("*").alias("copies"))
    )
    enriched = salted_join(
        hot_df, step_aggs.drop("copies"), [*keys, step_col], is_hot_step
    )
    return transform_rows(rows.filter(~is_hot)).unionByName(enriched)


def _estimate_hot_key_sizes(
    rows: DataFrame, groupings: Sequence[Keys], max_keys: int
) -> list[dict[int, float]]:
    """Estimate row counts by hot-key hash per grouping, keeping the top ``max_keys`` overall."""
    sizes: list[dict[int, float]] = [{} for _ in groupings]
    if fits_in_one_partition(rows):
        return sizes
    hot_threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    sample_fraction = min(1.0, SAMPLES_PER_HOT_KEY / hot_threshold)
    top_keys = (
        rows.sample(sample_fraction, seed=0)
        .select(
            posexplode(array(*map(_hash_keys, groupings))).alias("grouping", "digest")
        )
        .groupBy("grouping", "digest")
        .count()
        .filter(col("count") > hot_threshold * sample_fraction)
        .orderBy(desc("count"), "grouping")
        .take(max_keys)
    )
    for grouping, key_hash, count in top_keys:
        sizes[grouping][key_hash] = count / sample_fraction
    return sizes


def _hash_keys(keys: Keys) -> Column:
    return xxhash64(*keys) if keys else lit(0).cast("long")


def _hot_key_condition(keys: Keys, sizes: Mapping[int, float]) -> Column | None:
    return _hash_keys(keys).isin(*sizes) if sizes else None


def _repartition_for_sort(rows: DataFrame, keys: Keys, count: float) -> DataFrame:
    """Repartition about ``count`` rows by ``keys``, sizing partitions for repeated sorts."""
    if count <= SORTED_ROWS_PER_TASK:
        return rows.repartition(*keys)
    # Without an explicit partition count, AQE would coalesce partitions by compressed size, which
    # is a fraction of the memory the sorts need, and put a hot group back in a single task.
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(count / SORTED_ROWS_PER_TASK)), *keys
    )


def _with_window_aggregates(
    rows: DataFrame, levels: Mapping[tuple[str, ...], Aggregates]
) -> DataFrame:
    # Process finer levels first, so their parent levels can reuse the sort order.
    for level in sorted(levels, reverse=True):
        keys_not_null, window = all_not_null(level), Window.partitionBy(*level)
        rows = rows.withColumns(
            {
                name: when(keys_not_null, agg.over(window))
                for name, agg in levels[level].items()
            }
        )
    return rows
