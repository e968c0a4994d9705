"""Arithmetic on timezone-naive (TIMESTAMP_NTZ) timestamps, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, expr, floor, lit, trunc

Time = str | date | datetime

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Feature bin width and the timestamp format used in CSV files.
BIN_WIDTH = timedelta(hours=3)
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_EPOCH = datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def as_datetime(time: Time) -> datetime:
    """Parse a timestamp, or a date as midnight. Raises `ValueError` for malformed or timezone-aware input."""
    parsed = datetime.fromisoformat(str(time))
    if parsed.tzinfo is not None:
        raise ValueError(f"times carry no zone, but got {time!r}")
    return parsed


def timestamp_literal(time: Time) -> Column:
    """Convert a date or timestamp to a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{as_datetime(time)}'")


def in_range(time: Column | str, start: Time | None, end: Time | None) -> Column:
    """Return a predicate for `start <= time <= end`. A bound of `None` leaves that side unbounded."""
    condition = lit(True)
    if start is not None:
        condition &= _to_column(time) >= timestamp_literal(start)
    if end is not None:
        condition &= _to_column(time) <= timestamp_literal(end)
    return condition


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the duration from `start` to `end`, truncated to whole seconds, as a fractional number of `unit`s."""
    return (_to_column(end) - _to_column(start)).cast("long") / unit.total_seconds()


def period_number(time: Column | str, width: timedelta) -> Column:
    """Return the index of the period containing `time`, counting periods of `width` from the Unix epoch."""
    return floor(elapsed(timestamp_literal(_EPOCH), time, width))


def period_start(period_index: Column | str, width: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_literal(_EPOCH) + lit(width) * _to_column(period_index)


def floor_time(time: Column | str, width: timedelta) -> Column:
    """Round a timestamp down to a period boundary."""
    return period_start(period_number(time, width), width)


def ceil_time(time: Column | str, width: timedelta) -> Column:
    """Round a timestamp up to a period boundary."""
    return period_start(ceil(elapsed(timestamp_literal(_EPOCH), time, width)), width)


def bin_end(time: Column | str, width: timedelta = BIN_WIDTH) -> Column:
    """Return the end T of the midnight-aligned bin [T - width, T) containing `time`, e.g. 09:00 for 06:00."""
    return period_start(period_number(time, width) + 1, width)


def to_calendar_date(time: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(time).cast("date")


def month_start(time: Column | str) -> Column:
    """Return the first day of the month containing `time`."""
    return trunc(to_calendar_date(time), "month")
