"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofweek,
    expr,
    floor,
    from_utc_timestamp,
    hour,
    lit,
    timestamp_micros,
    unix_micros,
)

LOCAL_ZONE = "Asia/Singapore"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECONDS_FROM_YEAR_ONE_TO_EPOCH = 62_135_596_800


def epoch_second(time: Column) -> Column:
    """Return whole seconds since the epoch, rounded down."""
    # The cast truncates towards zero, so measure from an origin that precedes every timestamp.
    elapsed = time - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return elapsed.cast("long") - _SECONDS_FROM_YEAR_ONE_TO_EPOCH


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the epoch."""
    seconds = (time - expr(_EPOCH)).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("long")


def from_epoch(offset: Column, unit: str = "SECOND") -> Column:
    """Return the TIMESTAMP_NTZ that is ``offset`` units after the epoch."""
    return expr(_EPOCH) + expr(f"INTERVAL 1 {unit}") * offset


def window_start_seconds(time: Column, window_seconds: int) -> Column:
    """Return the start, in epoch seconds, of the epoch-aligned window containing ``time``."""
    return floor(epoch_second(time) / window_seconds) * window_seconds


def window_start(time: Column, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned, half-open tumbling window containing ``time``."""
    return from_epoch(window_start_seconds(time, window_seconds))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return from_epoch(unix_micros(timestamp), "MICROSECOND")


def from_utc_ntz(utc_time: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to a timezone-aware timestamp, as watermarks require."""
    return timestamp_micros(epoch_micros(utc_time))


def utc_to_local(utc_time: Column, time_zone: str = LOCAL_ZONE) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to local time in ``time_zone``."""
    # Unlike convert_timezone, this resolves the time zone once rather than per row.
    return to_utc_ntz(from_utc_timestamp(from_utc_ntz(utc_time), time_zone))


def hour_or_zero(time: Column | str) -> Column:
    """Return the hour (0 to 23), or 0 for a null timestamp."""
    return coalesce(hour(time), lit(0))


def weekday_or_zero(time: Column | str) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7, or 0 for a null timestamp."""
    return coalesce(dayofweek(time), lit(0))
