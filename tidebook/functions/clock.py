"""Epoch-based time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY


def period_start(timestamp: Column | str, seconds: Column | int) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned period of length ``seconds``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, _to_micros(seconds)))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds``, which may be negative, to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + _to_micros(seconds))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def overlapping_periods(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Return an array of start timestamps for all periods that overlap ``[start, end]``."""
    first_period, last_period = (
        unix_seconds(period_start(timestamp, seconds)) for timestamp in (start, end)
    )
    return sequence(first_period, last_period, lit(seconds)).cast("array<timestamp>")


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return (pmod(unix_seconds(timestamp), DAY) / HOUR).cast("int")


def epoch_hour(timestamp: Column | str) -> Column:
    """Return whole hours since the epoch, for use as a time-zone-independent partition value."""
    return floor(unix_seconds(timestamp) / HOUR).cast("int")


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of ``date`` in UTC."""
    return timestamp_seconds(unix_date(date).cast("bigint") * DAY)


def _to_micros(seconds: Column | int) -> Column | int:
    return (
        seconds.cast("bigint") if isinstance(seconds, Column) else seconds
    ) * MICROS_PER_SECOND
