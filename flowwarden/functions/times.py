"""Time buckets that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    java_method,
    lit,
    pmod,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86_400
_MAX_EPOCH_SECONDS = 1e10


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return value - pmod(value, lit(step))


def utc_hour(timestamp_col: str) -> Column:
    return timestamp_seconds(floor_to(unix_seconds(timestamp_col), _SECONDS_PER_HOUR))


def utc_date(timestamp_col: str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def wall_clock() -> Column:
    """Return each row's processing time, unlike ``current_timestamp`` (fixed at query start)."""
    millis = java_method(lit("java.lang.System"), lit("currentTimeMillis"))
    return timestamp_millis(millis.cast("bigint"))


def epoch_seconds(timestamp_col: Column | str) -> Column:
    return unix_micros(timestamp_col) / MICROS_PER_SECOND


def has_sent_time() -> Column:
    """Check whether a decoded message's ``ingest_ts`` is in the valid range for epoch seconds."""
    ingest_ts = col("ingest_ts")
    return (ingest_ts >= 0) & (ingest_ts < _MAX_EPOCH_SECONDS)
