"""UTC time arithmetic and strict ISO 8601 parsing."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    left,
    length,
    lit,
    lpad,
    pmod,
    rtrim,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Spark's casts also accept partial values such as "2024" or "08:00:00", so the format is validated first.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_ZONE_PATTERN = r"Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9]"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_micros(dt: datetime) -> int:
    return to_micros(to_utc(dt) - datetime(1970, 1, 1, tzinfo=UTC))


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return timestamp_micros(lit(epoch_micros(dt)))


def shift_time(time: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(time) + to_micros(duration))


def floor_time(time: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` in UTC."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(interval))))


def ceil_time(time: Column | str, interval: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``interval`` in UTC."""
    micros = unix_micros(time)
    return timestamp_micros(micros + pmod(-micros, lit(to_micros(interval))))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of seconds from ``start`` to ``end``."""
    return micros_between(start, end) / to_micros(SECOND)


def to_utc_ntz(time: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    return timestamp_add("MICROSECOND", unix_micros(time), _epoch_ntz())


def from_utc_ntz(time_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    return timestamp_seconds((time_ntz - _epoch_ntz()).cast("decimal(20,6)"))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def format_iso_timestamp(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSSSS`` in UTC, without a zone suffix."""
    fraction = lpad(
        pmod(unix_micros(time), lit(to_micros(SECOND))).cast("string"), 6, "0"
    )
    return concat(
        utc_date(time).cast("string"),
        lit("T"),
        format_time_of_day(time),
        lit("."),
        fraction,
    )


def format_time_of_day(time: Column | str) -> Column:
    """Format a timestamp as ``HH:mm:ss`` in UTC, truncating fractional seconds."""
    return substring(to_utc_ntz(time).cast("string"), 12, 8)


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date with optional time, fraction and zone; null if invalid. The zone defaults to UTC."""
    offset = substring(text, -6, 6)
    has_offset = offset.like("+__:__") | offset.like("-__:__")
    local_text = (
        when(has_offset, left(text, length(text) - 6))
        .when(length(text) == 10, concat(text, lit("T00:00:00")))
        .otherwise(rtrim(text, lit("Z")))
    )
    abs_offset_minutes = substring(offset, 2, 2).cast("long") * 60 + substring(
        offset, 5, 2
    ).cast("long")
    offset_minutes = (
        when(~has_offset, 0)
        .when(offset.startswith("-"), -abs_offset_minutes)
        .otherwise(abs_offset_minutes)
    )
    local_micros = unix_micros(concat(local_text, lit("Z")).try_cast("timestamp"))
    is_well_formed = text.rlike(
        rf"\A{_DATE_PATTERN}({_TIME_PATTERN}({_ZONE_PATTERN})?)?\z"
    )
    return when(
        is_well_formed,
        timestamp_micros(local_micros - offset_minutes * to_micros(MINUTE)),
    )


def _epoch_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
