"""Time arithmetic on UTC timestamps stored as ``timestamp_ntz``.

Nothing here is cast to or from Spark's time-zone-aware timestamp type, so results are independent of
the session time zone and its DST transitions.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    datediff,
    floor,
    from_utc_timestamp,
    least,
    lit,
    pmod,
    split,
    substring,
    timestamp_micros,
    to_utc_timestamp,
    unix_micros,
    window,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1)
PACIFIC = "America/Los_Angeles"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime; naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal in UTC."""
    return lit(as_utc(dt).isoformat(sep=" ")).cast("timestamp_ntz")


def units_between(start: Column, end: Column, unit: timedelta = MICROSECOND) -> Column:
    """Count the whole ``unit`` intervals between two timestamps using exact integer division."""
    return call_function("div", end - start, lit(unit))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return utc_literal(EPOCH) + lit(MICROSECOND) * micros


def epoch_seconds(time_col: Column) -> Column:
    """Return seconds since the Unix epoch as a decimal with microsecond precision."""
    return (time_col - utc_literal(EPOCH)).cast("decimal(18,6)")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp; the inverse of :func:`epoch_seconds`."""
    return from_epoch_micros((seconds * 1_000_000).cast("bigint"))


def floor_time(time_col: Column | str, duration: timedelta) -> Column:
    """Floor ``time_col`` to the start of its midnight-aligned window of the given ``duration``.

    Uses Spark's tumbling window, so only one is allowed per projection and rows with a null timestamp are dropped.
    """
    return window(time_col, f"{duration // MICROSECOND} microseconds").start


def date_of(time_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return col(time_col).cast("date")


def start_of_day(date: Column) -> Column:
    """Return the timestamp of midnight at the start of ``date``."""
    return date.cast("timestamp_ntz")


def to_zoned_timestamp(time_col: str) -> Column:
    """Convert a column to Spark's time-zone-aware timestamp type, required by watermarks and time zone functions."""
    return timestamp_micros(units_between(utc_literal(EPOCH), col(time_col)))


def to_zone(time_col: str, zone: str = PACIFIC, source_zone: str = "UTC") -> Column:
    """Convert ``time_col`` from local time in ``source_zone`` to local time in ``zone``, accounting for DST.

    ``convert_timezone`` is equivalent, but looks up both zones by name for every row.
    """
    instant = (
        to_zoned_timestamp(time_col)
        if source_zone == "UTC"
        else to_utc_timestamp(to_zoned_timestamp(time_col), source_zone)
    )
    return from_epoch_micros(unix_micros(from_utc_timestamp(instant, zone)))


def format_minute(time_col: Column) -> Column:
    """Format ``time_col`` as ``yyyy-MM-dd HH:mm``."""
    return substring(time_col.cast("string"), 1, len("yyyy-MM-dd HH:mm"))


def date_partition_columns(time_col: str) -> list[Column]:
    """Return the ``year``, ``month`` and ``day`` of a timestamp column as zero-padded strings."""
    parts = split(date_of(time_col).cast("string"), "-")
    return [
        parts[index].alias(name) for index, name in enumerate(("year", "month", "day"))
    ]


def weekdays_before(date: Column) -> Column:
    """Count the weekdays (Monday to Friday) before ``date``; subtract two results to count those in a range."""
    days = datediff(date, lit("0001-01-01").cast("date"))
    return (floor(days / 7) * 5 + least(pmod(days, lit(7)), lit(5))).cast("int")
