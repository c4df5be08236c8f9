"""Payment velocity: per-user counts in fixed, sliding and rolling windows.

Windows include their start and exclude their end. Payments with a null user or timestamp belong to
no window. All functions handle skew, so a hot user's payments are never sent to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    count_if,
    explode_outer,
    expr,
    floor,
    get,
    inline,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)

from swipewatch.functions import clock
from swipewatch.functions.arithmetic import all_not_null, alias_columns
from swipewatch.functions.rules import (
    SHORT_VELOCITY_LIMIT,
    LONG_VELOCITY_LIMIT,
    VelocityLimit,
)
from swipewatch.operators.ordering import with_running_sums
from swipewatch.operators.skew import with_group_aggregates, with_step_aggregates
from swipewatch.sources.storage import checkpoint_reliably

# Sliding and rolling windows partition each user's payments into time blocks of this length.
BLOCK_SECONDS = 3_600

_USER_BLOCK_KEYS = ("user_id", "_block")


def filter_with_user_and_time(payments: DataFrame, time_col: str) -> DataFrame:
    """Return the payments with a non-null user and timestamp."""
    return payments.filter(_has_user_and_time(time_col))


def count_fixed_windows(
    payments: DataFrame,
    time_col: str,
    limits: Sequence[VelocityLimit] = (SHORT_VELOCITY_LIMIT, LONG_VELOCITY_LIMIT),
) -> DataFrame:
    """Count payments per window length, user and non-empty epoch-aligned window in one scan."""
    windows = [
        struct(
            lit(limit.seconds).alias("window_seconds"),
            lit(limit.max_payments).alias("_allowed"),
            clock.window_start_seconds(col(time_col), limit.seconds).alias("_start"),
        )
        for limit in limits
    ]
    return (
        filter_with_user_and_time(payments, time_col)
        .select("user_id", inline(array(*windows)))
        .groupBy("window_seconds", "_allowed", "user_id", "_start")
        .agg(F.count("*").alias("tx_count"))
        .select(
            "window_seconds",
            "user_id",
            clock.from_epoch(col("_start")).alias("window_start"),
            "tx_count",
            (col("tx_count") > col("_allowed")).cast("int").alias("is_rapid"),
        )
    )


def with_fixed_window_count(
    payments: DataFrame, time_col: str, seconds: int, output_col: str
) -> DataFrame:
    """Add ``window_start`` and the user's payment count in that window as ``output_col``.

    The count is null if the user or timestamp is null.
    """
    windowed = payments.withColumn(
        "window_start", clock.window_start(col(time_col), seconds)
    )
    return with_group_aggregates(
        windowed, ["user_id", "window_start"], {output_col: F.count("*")}
    )


def with_closed_window_counts(
    payments: DataFrame, time_col: str, seconds: int, output_col: str
) -> DataFrame:
    """Match each payment to its user's non-empty windows, treating window ends as inclusive.

    Counts still use half-open windows. A payment exactly on a boundary appears twice if its user
    also paid in the previous window. Payments without a user or timestamp appear once, with nulls.
    """
    current_start = col("_own_start")
    previous_start = current_start - expr(f"INTERVAL {seconds} SECONDS")
    starts = when(
        current_start == col(time_col), array(current_start, previous_start)
    ).otherwise(array(current_start))
    candidates = payments.withColumn(
        "_own_start",
        when(_has_user_and_time(time_col), clock.window_start(col(time_col), seconds)),
    ).select(
        *payments.columns, posexplode(starts).alias("_windows_back", "window_start")
    )

    in_window = col("_windows_back") == 0
    counted = with_group_aggregates(
        candidates, ["user_id", "window_start"], {output_col: count_if(in_window)}
    )
    return counted.filter(in_window | (col(output_col) > 0)).drop("_windows_back")


def with_user_window_summary(
    payments: DataFrame, time_col: str, limit: VelocityLimit = LONG_VELOCITY_LIMIT
) -> DataFrame:
    """Add a summary of the user's non-empty windows to each payment, without a join fan-out.

    Adds ``own_tx_count``, ``paired_windows``, ``rapid_windows`` and ``peak_tx_count``. Payments
    without a user or timestamp are dropped.
    """
    count = col("own_tx_count")

    def build_user_aggregates(is_first_in_window: Column) -> dict[str, Column]:
        return {
            "paired_windows": count_if(is_first_in_window),
            "rapid_windows": count_if(
                is_first_in_window & (count > limit.max_payments)
            ),
            "peak_tx_count": F.max(count),
        }

    def transform_rows(df: DataFrame) -> DataFrame:
        by_user = Window.partitionBy("user_id")
        by_window = Window.partitionBy("user_id", "_start")
        is_first = (
            ~lag("_start").over(by_user.orderBy("_start")).eqNullSafe(col("_start"))
        )
        aggregates = build_user_aggregates(col("_is_first"))
        return (
            df.repartition("user_id")
            .withColumns(
                {"own_tx_count": F.count("*").over(by_window), "_is_first": is_first}
            )
            .withColumns({name: agg.over(by_user) for name, agg in aggregates.items()})
            .drop("_is_first")
        )

    def transform_steps(step_counts: DataFrame) -> DataFrame:
        windows = checkpoint_reliably(
            step_counts.withColumnRenamed("copies", "own_tx_count")
        )
        hot_users = windows.groupBy("user_id").agg(
            *alias_columns(build_user_aggregates(lit(True)))
        )
        return windows.join(broadcast(hot_users), "user_id")

    start = clock.window_start_seconds(col(time_col), limit.seconds)
    windowed = filter_with_user_and_time(payments, time_col).withColumn("_start", start)
    return with_step_aggregates(
        windowed, ["user_id"], "_start", transform_rows, transform_steps
    ).drop("_start")


def count_by_user_second(
    payments: DataFrame, time_col: str, seconds: int, extra_keys: Sequence[Column] = ()
) -> DataFrame:
    """Count payments per user and ``second``, and in each sliding window containing that second.

    ``tx_count`` is the count for the second, and ``window_counts[k]`` is the count for the window
    starting k seconds earlier. ``extra_keys`` adds grouping columns to the per-second rows.
    """
    return (
        _count_seconds_in_blocks(payments, time_col, seconds, extra_keys)
        .filter(_is_in_own_block())
        .drop("_block")
    )


def count_sliding_windows(
    payments: DataFrame, time_col: str, limit: VelocityLimit = SHORT_VELOCITY_LIMIT
) -> DataFrame:
    """Count payments per user and non-empty sliding window, with a one-second slide.

    Rows are exploded into windows only after the last shuffle.
    """
    start = col("second") - col("_seconds_back")
    return (
        _assign_windows_to_first_second(payments, time_col, limit.seconds)
        .select(
            "user_id", "second", posexplode("opened").alias("_seconds_back", "tx_count")
        )
        .select(
            "user_id",
            clock.from_epoch(start).alias("window_start"),
            clock.from_epoch(start + limit.seconds).alias("window_end"),
            "tx_count",
            limit.exceeded_by(col("tx_count")).alias("is_rapid_tx"),
        )
    )


def with_peak_count(payments: DataFrame, time_col: str, seconds: int) -> DataFrame:
    """Add the user's count in the payment's busiest sliding window and in its fixed window.

    The columns are ``peak_count`` and ``fixed_count``. Both are 1 if the user or timestamp is null.
    """
    counts = col("window_counts")
    fixed_count = get(counts, pmod("second", lit(seconds)).cast("int"))
    return _with_window_counts(payments, time_col, seconds).select(
        *payments.columns,
        coalesce(array_max(counts), lit(1)).alias("peak_count"),
        coalesce(fixed_count, lit(1)).alias("fixed_count"),
    )


def with_sliding_windows(
    payments: DataFrame, time_col: str, seconds: int, output_col: str
) -> DataFrame:
    """Explode each payment into its sliding windows, with the user's count as ``output_col``.

    A payment without a user or timestamp yields one row with a null ``window_start`` and count 1.
    """
    windows = posexplode_outer("window_counts").alias("_seconds_back", "_count")
    return (
        _with_window_counts(payments, time_col, seconds)
        .select("*", windows)
        .select(
            *payments.columns,
            clock.from_epoch(col("second") - col("_seconds_back")).alias(
                "window_start"
            ),
            coalesce("_count", lit(1)).alias(output_col),
        )
    )


def find_burst_episodes(
    payments: DataFrame, time_col: str, limit: VelocityLimit = SHORT_VELOCITY_LIMIT
) -> DataFrame:
    """Merge each user's overlapping or adjacent over-limit sliding windows into episodes."""

    def is_rapid(count: Column) -> Column:
        return count > limit.max_payments

    rapid_starts = transform(
        "window_counts",
        lambda count, offset: when(is_rapid(count), col("second") - offset),
    )
    intervals = (
        _assign_windows_to_first_second(payments, time_col, limit.seconds)
        .withColumn("peak_count", array_max("window_counts"))
        .filter(is_rapid(col("peak_count")))
        .withColumns(
            {
                "_start": array_min(rapid_starts),
                "_end": array_max(rapid_starts) + limit.seconds,
                "rapid_windows": size(F.filter("opened", is_rapid)),
            }
        )
    )
    # Only episodes near a block boundary can continue into another block; each has at most two.
    block_start = col("_block") * BLOCK_SECONDS
    is_interior = (col("_start") >= block_start + limit.seconds) & (
        col("_end") <= block_start + BLOCK_SECONDS - limit.seconds
    )
    partial_episodes = _merge_intervals(intervals).withColumn(
        "_block", when(is_interior, col("_block"))
    )
    return _merge_intervals(partial_episodes).select(
        "user_id",
        clock.from_epoch(col("_start")).alias("episode_start"),
        clock.from_epoch(col("_end")).alias("episode_end"),
        "rapid_windows",
        "peak_count",
        "tx_count",
    )


def with_rolling_count(
    payments: DataFrame, time_col: str, seconds: int, output_col: str
) -> DataFrame:
    """Add the user's count over the trailing ``seconds``, up to and including each payment.

    The count is 0 if the user or timestamp is null. A sliding frame would re-aggregate the whole
    window for every payment, so the count is computed as the difference of two running totals:
    payments that have entered the window, and payments that have expired from it.
    """
    event_micros = col("_micros")
    window_micros = seconds * 1_000_000

    def transform_rows(df: DataFrame) -> DataFrame:
        by_block = Window.partitionBy(*_USER_BLOCK_KEYS).orderBy(event_micros)
        arrived = F.count("*").over(by_block.rangeBetween(Window.unboundedPreceding, 0))
        expired = F.count("*").over(
            by_block.rangeBetween(Window.unboundedPreceding, -window_micros)
        )
        return df.withColumn(output_col, arrived - expired)

    def transform_steps(step_counts: DataFrame) -> DataFrame:
        arrival = struct(event_micros, col("copies").alias("change"))
        expiry = struct(
            (event_micros + window_micros).alias("_micros"),
            (-col("copies")).alias("change"),
        )
        deltas = (
            step_counts.select(*_USER_BLOCK_KEYS, inline(array(arrival, expiry)))
            .groupBy(*_USER_BLOCK_KEYS, event_micros)
            .agg(F.sum("change").alias("change"))
        )
        totals = with_running_sums(deltas, _USER_BLOCK_KEYS, [event_micros], ["change"])
        count = col("change_before") + col("change")
        return totals.select(*_USER_BLOCK_KEYS, event_micros, count.alias(output_col))

    timestamped = payments.withColumns(
        {
            "second": clock.epoch_second(col(time_col)),
            "_micros": clock.epoch_micros(col(time_col)),
        }
    )
    replicated = _replicate_to_blocks(timestamped, earlier=0, later=seconds)
    counted = with_step_aggregates(
        replicated, _USER_BLOCK_KEYS, "_micros", transform_rows, transform_steps
    )
    rolling_count = when(_has_user_and_time(time_col), col(output_col)).otherwise(0)
    return counted.filter(_is_in_own_block()).select(
        *payments.columns, rolling_count.alias(output_col)
    )


def _has_user_and_time(time_col: str) -> Column:
    return all_not_null(["user_id", time_col])


def _replicate_to_blocks(df: DataFrame, earlier: int, later: int) -> DataFrame:
    """Replicate each row to every ``_block`` overlapping ``[second - earlier, second + later]``."""
    second = col("second")
    first, last = ((second + offset) / BLOCK_SECONDS for offset in (-earlier, later))
    return df.withColumn("_block", explode_outer(sequence(floor(first), floor(last))))


def _is_in_own_block() -> Column:
    """Return a predicate that excludes the replicas added by :func:`_replicate_to_blocks`."""
    return col("_block").eqNullSafe(floor(col("second") / BLOCK_SECONDS))


def _window_counts(weight: Column, seconds: int) -> Column:
    """Sum ``weight`` over each window starting 0, 1, 2, ... seconds before the row's second."""
    by_block = Window.partitionBy(*_USER_BLOCK_KEYS).orderBy("second")
    frames = [
        by_block.rangeBetween(-offset, seconds - 1 - offset)
        for offset in range(seconds)
    ]
    return array(*map(F.sum(weight).over, frames))


def _count_seconds_in_blocks(
    payments: DataFrame, time_col: str, seconds: int, extra_keys: Sequence[Column] = ()
) -> DataFrame:
    """Return the rows of :func:`count_by_user_second` with ``_block``, including replicas."""
    counts = (
        filter_with_user_and_time(payments, time_col)
        .groupBy(
            "user_id", clock.epoch_second(col(time_col)).alias("second"), *extra_keys
        )
        .agg(F.count("*").alias("tx_count"))
    )
    replicated = _replicate_to_blocks(counts, earlier=seconds - 1, later=seconds - 1)
    return replicated.withColumn(
        "window_counts", _window_counts(col("tx_count"), seconds)
    )


def _assign_windows_to_first_second(
    payments: DataFrame, time_col: str, seconds: int
) -> DataFrame:
    """Assign each window's count to its first non-empty second, in the ``opened`` array."""
    second = col("second")
    gap_seconds = second - lag(second).over(
        Window.partitionBy(*_USER_BLOCK_KEYS).orderBy(second)
    )
    new_window_counts = F.slice(
        "window_counts", 1, least(gap_seconds, lit(seconds)).cast("int")
    )
    counted = _count_seconds_in_blocks(payments, time_col, seconds)
    return counted.withColumn("opened", new_window_counts).filter(_is_in_own_block())


def _with_window_counts(payments: DataFrame, time_col: str, seconds: int) -> DataFrame:
    """Add ``second`` and ``window_counts`` as in :func:`count_by_user_second`.

    ``window_counts`` is null if the user or timestamp is null.
    """
    timestamped = payments.withColumn("second", clock.epoch_second(col(time_col)))
    counted = with_step_aggregates(
        _replicate_to_blocks(timestamped, earlier=seconds - 1, later=seconds - 1),
        _USER_BLOCK_KEYS,
        "second",
        lambda df: df.withColumn("window_counts", _window_counts(lit(1), seconds)),
        lambda step_counts: step_counts.withColumn(
            "window_counts", _window_counts(col("copies"), seconds)
        ),
    )
    valid_counts = when(_has_user_and_time(time_col), col("window_counts"))
    return counted.filter(_is_in_own_block()).withColumn("window_counts", valid_counts)


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[_start, _end)`` intervals within each user and block."""
    by_block = Window.partitionBy(*_USER_BLOCK_KEYS).orderBy("_start")
    previous_max_end = F.max("_end").over(
        by_block.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_after_gap", col("_start") > previous_max_end)
        .withColumn("_stretch", count_if("_after_gap").over(by_block))
        .groupBy(*_USER_BLOCK_KEYS, "_stretch")
        .agg(
            F.min("_start").alias("_start"),
            F.max("_end").alias("_end"),
            F.sum("rapid_windows").alias("rapid_windows"),
            F.max("peak_count").alias("peak_count"),
            F.sum("tx_count").alias("tx_count"),
        )
    )
