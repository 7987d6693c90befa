"""UTC date and time expressions that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    unix_seconds,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def from_unix_micros(unix_micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=unix_micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the `duration`-long period containing `timestamp`, from the epoch."""
    return floor(unix_seconds(timestamp) / duration.total_seconds())


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given `period_index`."""
    return timestamp_micros(index * to_micros(duration))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return period_start(period_index(timestamp, HOUR), HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))
