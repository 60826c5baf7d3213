"""Date and time column expressions. All use UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    format_string,
    lit,
    pmod,
    rint,
    substring,
    timestamp_add,
    timestamp_micros,
    translate,
    trunc,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

MICROS_PER_SECOND = 1_000_000

# The ISO 8601 formats that producers send: whole seconds, then an optional fraction and offset.
# The minimum year is 1, and the maximum offset is 18 hours.
TIME_STRING_PATTERN = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r"(?:\.\d{1,6})?(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?\z"
)

# Inclusive bounds for the years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def period_number(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the number of intervals between the epoch and the timestamp, rounded down."""
    return call_function(
        "div", _floor_micros(timestamp, interval), lit(to_micros(interval))
    )


def period_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Floor the timestamp to the start of its epoch-aligned interval."""
    return timestamp_micros(_floor_micros(timestamp, interval))


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert fractional epoch seconds to the nearest timestamp, or null if out of range."""
    micros = rint(seconds * MICROS_PER_SECOND).cast("bigint")
    return when(seconds.between(*_EPOCH_SECONDS_RANGE), timestamp_micros(micros))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string, returning null if it is not a valid timestamp.

    A string without an offset is interpreted as UTC.
    """
    has_offset = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    with_offset = when(has_offset, text).otherwise(concat(text, lit("Z")))
    return when(text.rlike(TIME_STRING_PATTERN), with_offset.try_cast(TimestampType()))


def iso_timestamp(timestamp: Column | str, offset: bool = False) -> Column:
    """Format the timestamp as ISO 8601, including six-digit microseconds only if nonzero."""
    seconds = period_number(timestamp, timedelta(seconds=1))
    fraction = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    utc_ntz = timestamp_add(
        "SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return concat(
        translate(utc_ntz.cast("string"), " ", "T"),
        when(fraction == 0, "").otherwise(format_string(".%06d", fraction)),
        lit("+00:00" if offset else ""),
    )


def _floor_micros(timestamp: Column | str, interval: timedelta) -> Column:
    epoch_micros = unix_micros(timestamp)
    return epoch_micros - pmod(epoch_micros, lit(to_micros(interval)))
