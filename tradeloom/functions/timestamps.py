"""UTC dates, timestamps and batch boundaries, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    struct,
    timestamp_millis,
    to_csv,
    unix_micros,
    when,
)

from tradeloom.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

BATCH_SECONDS = 5
BEFORE_ALL_BATCHES = -(2**62)
AFTER_ALL_BATCHES = 2**62

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]++)?"


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, or return null if it is invalid."""
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss[.fraction]Z`` timestamp, or return null if it is invalid."""
    return when(text.rlike(rf"\A{_DATE}T{_TIME}Z\z"), text.try_cast("timestamp"))


def micros_to_date(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return micros_to_date(unix_micros(instant))


def iso_millis(instant: Column) -> Column:
    """Format a timestamp in UTC, truncated to milliseconds, e.g. ``2024-03-19T08:00:00.120Z``."""
    # Unlike date_format, to_csv accepts an explicit time zone.
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
    return when(instant.isNotNull(), to_csv(struct(instant), options))


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded towards negative infinity."""
    return floor_div(unix_micros(end) - unix_micros(start), 1_000)


def batch_end_millis(instant: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Return the exclusive end, in epoch ms, of the epoch-aligned batch containing ``instant``."""
    return (floor_div(unix_micros(instant), seconds * MICROS_PER_SECOND) + 1) * (
        seconds * 1_000
    )


def batch_end(instant: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Return the exclusive end timestamp of the epoch-aligned batch containing ``instant``."""
    return timestamp_millis(batch_end_millis(instant, seconds))
