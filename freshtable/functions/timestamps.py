"""UTC date arithmetic and timestamp parsing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

# Timestamp format used in message payloads, e.g. 2025-03-09T02:30:00.120Z.
WIRE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_WIRE_PATTERN = rf"{_DATE_PATTERN}T{_TIME_PATTERN}\.\d{{1,3}}Z"
_LOCAL_DATETIME_PATTERN = rf"{_DATE_PATTERN}[T ]{_TIME_PATTERN}(\.\d{{1,6}})?"
_ZONED_DATETIME_PATTERN = rf"{_LOCAL_DATETIME_PATTERN}(Z|[+-]\d\d:\d\d)"
_EPOCH_MILLIS_PATTERN = r"\d{13}"


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded toward negative infinity."""
    micros = unix_micros(end) - unix_micros(start)
    return unix_millis(timestamp_micros(micros))


def parse_wire_timestamp(text: Column) -> Column:
    """Parse a ``WIRE_FORMAT`` timestamp with 1-3 fractional digits; return null for other input."""
    return when(_matches_pattern(text, _WIRE_PATTERN), text.try_cast("timestamp"))


def parse_lenient_timestamp(text: Column) -> Column:
    """Parse timestamp formats that producers send by mistake; return null for other input.

    Accepts a datetime with up to six fractional digits and an optional time zone (default UTC),
    or 13-digit epoch milliseconds.
    """
    return (
        when(
            _matches_pattern(text, _ZONED_DATETIME_PATTERN), text.try_cast("timestamp")
        )
        .when(
            _matches_pattern(text, _LOCAL_DATETIME_PATTERN),
            concat(text, lit("Z")).try_cast("timestamp"),
        )
        .when(
            _matches_pattern(text, _EPOCH_MILLIS_PATTERN),
            timestamp_millis(text.try_cast("bigint")),
        )
    )


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
