"""Conversions between UTC TIMESTAMP_NTZ values and epoch time, independent of the session time zone."""

import time

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, timestamp_add, when

HOUR_MS = 3_600_000
# The first and the last millisecond of the years 1 to 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def now_millis() -> int:
    """Return the current time in epoch milliseconds, which writers use as the document version."""
    return time.time_ns() // 1_000_000


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "long"
    )


def epoch_micros(timestamp: Column) -> Column:
    return call_function(
        "div", timestamp - expr(_EPOCH), expr("INTERVAL '0.000001' SECOND")
    )


def epoch_millis(timestamp: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    # Division truncates toward zero, so measure from year 1 to keep the interval non-negative and round down.
    return (
        call_function(
            "div", timestamp - expr(_YEAR_ONE), expr("INTERVAL '0.001' SECOND")
        )
        + MIN_EPOCH_MS
    )


def from_epoch_millis_unchecked(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp. The caller must ensure that the value is in range."""
    return timestamp_add("MILLISECOND", millis, expr(_EPOCH))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or return null if the value is out of range."""
    return when(
        millis.between(MIN_EPOCH_MS, MAX_EPOCH_MS), from_epoch_millis_unchecked(millis)
    )


def interval_start(timestamp: Column, interval_ms: int) -> Column:
    """Truncate a timestamp to the start of its interval of length `interval_ms`."""
    return from_epoch_millis_unchecked(
        floor_div(epoch_millis(timestamp), interval_ms) * interval_ms
    )
