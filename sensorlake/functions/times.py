"""Parsing and bucketing of ``timestamp_ntz`` values.

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert through the session time zone, which
shifts wall-clock times that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.numbers import integer_divide

# Accepted timestamp arguments: a date, a datetime or an ISO 8601 string.
TimestampLike = date | datetime | str

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# Epoch for second counts. No timestamp precedes it, so integer division always rounds down.
_ORIGIN = "0001-01-01"

# The raw export uses month-first dates and a 12-hour clock: 03/11/2024 01:05:00 PM.
_EXPORT_TIME = (
    r"\A\d\d?/\d\d?/(?!0000)\d\d\d\d (?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
)
_PADDED_EXPORT_LENGTH = len("03/11/2024 01:05:00 PM")

ISO_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
ISO_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = rf"\A{ISO_DATE}(?:[T ]{ISO_CLOCK}(?:\.\d+)?(?:Z|{_ISO_OFFSET})?)?\z"
_ISO_MILLISECOND_LENGTH = len("2024-09-01T05:00:00.000")


def timestamp_ntz_literal(timestamp: TimestampLike) -> Column:
    """Return a ``timestamp_ntz`` literal, converting timezone-aware values to UTC."""
    parsed = datetime.fromisoformat(str(timestamp))
    if parsed.tzinfo:
        parsed = parsed.astimezone(UTC).replace(tzinfo=None)
    return F.lit(parsed.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Return a day-time interval literal for timestamp arithmetic and comparisons."""
    return F.make_dt_interval(secs=F.lit(duration.total_seconds()))


def in_period(time: Column, start: TimestampLike, end: TimestampLike) -> Column:
    """Check whether ``time`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (time >= timestamp_ntz_literal(start)) & (time < timestamp_ntz_literal(end))


def in_year(time: Column, year: int) -> Column:
    """Check whether ``time`` is in ``year``. Unlike ``year(time) = ...``, this allows Parquet predicate pushdown."""
    return in_period(time, date(year, 1, 1), date(year + 1, 1, 1))


def day_of(time: Column) -> Column:
    """Return the wall-clock date."""
    return time.cast("date")


def month_of(time: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(time), "month")


def to_seconds(time: Column) -> Column:
    """Convert a timestamp to whole seconds since ``_ORIGIN``, for differences and bucketing."""
    return (time - timestamp_ntz_literal(_ORIGIN)).cast("long")


def from_seconds(seconds: Column) -> Column:
    """Convert the output of `to_seconds` back to a timestamp."""
    return timestamp_ntz_literal(_ORIGIN) + seconds.cast("interval second")


def to_hours(time: Column) -> Column:
    """Return the hourly bucket index. Consecutive hours have consecutive indices."""
    return integer_divide(to_seconds(time), HOUR_SECONDS)


def from_hours(hours: Column) -> Column:
    """Return the start timestamp of an hourly bucket from `to_hours`."""
    return from_seconds(hours * HOUR_SECONDS)


def parse_export_time(text: Column) -> Column:
    """Parse ``M/D/YYYY h:mm:ss AM|PM``. Return null for other formats and invalid dates."""
    # Most timestamps are zero-padded, and fixed-position substrings are much faster than a regex.
    padded = F.concat_ws(
        "-",
        text.substr(7, 4),
        text.substr(1, 2),
        F.concat(text.substr(4, 2), text.substr(11, 9)),
    )
    unpadded = F.regexp_replace(text, r"(\d+)/(\d+)/(\d+) (\S+) .M", "$3-$1-$2 $4")
    year_first = F.when(
        F.octet_length(text) == _PADDED_EXPORT_LENGTH, padded
    ).otherwise(unpadded)
    timestamp_12h = year_first.try_cast("timestamp_ntz")
    half_day_offset = text.endswith("PM").cast("int") - text.contains(" 12:").cast(
        "int"
    )
    return F.when(
        text.rlike(_EXPORT_TIME),
        timestamp_12h + (half_day_offset * 12).cast("interval hour"),
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO date or timestamp to UTC, truncated to milliseconds, or null if invalid. No offset means UTC."""
    sign = text.substr(-6, 1)
    has_offset = sign.isin("+", "-") & text.contains(":")
    local_text = F.when(has_offset, F.left(text, F.length(text) - 6)).otherwise(
        F.btrim(text, F.lit("Z"))
    )
    minutes = text.substr(-5, 2).try_cast("int") * 60 + text.substr(-2, 2).try_cast(
        "int"
    )
    offset = (
        F.when(~has_offset, 0)
        .when(sign == "-", -minutes)
        .otherwise(minutes)
        .cast("interval minute")
    )
    local_timestamp = local_text.substr(1, _ISO_MILLISECOND_LENGTH).try_cast(
        "timestamp_ntz"
    )
    return F.when(text.rlike(_ISO_TIME), local_timestamp - offset)


def format_iso_time(time: Column) -> Column:
    """Format a wall-clock time as UTC without shifting it, truncated to milliseconds: 2024-09-01T05:00:00.000Z."""
    text = time.cast("string")
    milliseconds = F.rpad(text.substr(21, 3), 3, "0")
    return F.concat(
        text.substr(1, 10),
        F.lit("T"),
        text.substr(12, 8),
        F.lit("."),
        milliseconds,
        F.lit("Z"),
    )
