"""Time keys computed from epoch microseconds, independent of session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_DAY).cast("int"))


def floor_to(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding the timestamp."""
    width = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(_c(ts)) / width) * width)


def utc_hour(ts: Column | str) -> Column:
    return floor_to(ts, 3600)


def hour_of_day(ts: Column | str) -> Column:
    return (F.floor(F.unix_micros(_c(ts)) / (3600 * MICROS_PER_SECOND)) % 24).cast("int")


def day_key(day: Column | str) -> Column:
    """A date as a yyyyMMdd bigint, the key reports are stored under."""
    return F.date_format(_c(day), "yyyyMMdd").cast("bigint")


def time_key(ts: Column | str) -> Column:
    """A timestamp as a yyyyMMddHHmmss bigint (UTC)."""
    return F.date_format(_c(ts), "yyyyMMddHHmmss").cast("bigint")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference in seconds as a double with microsecond precision."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(1e6)
