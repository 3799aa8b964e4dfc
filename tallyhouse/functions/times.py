"""Strict timestamp parsing and arithmetic, independent of the session time zone.

Timestamps are UTC wall-clock values of type `timestamp_ntz` throughout the library.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"

# The two accepted formats: "2023-03-01 00:00:07" with optional fractional seconds in web logs, and
# "2023-03-01T00:00:07.250Z" in messages.
LOG_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}(?:\.\d+)?\z"
MESSAGE_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}\.\d{{3}}Z\z"

UTC_NOW_SQL = "convert_timezone('UTC', localtimestamp())"

_SECONDS_PER_DAY = 86_400


def parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse `text` as a timestamp, returning null if it is invalid or does not match `pattern`."""
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def date_literal(value: date) -> Column:
    """Create a date literal. `F.lit` fails on years before 1000, which occur in dirty data."""
    return F.lit(value.isoformat()).cast("date")


def timestamp_literal(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal. `F.lit` would shift it by the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def format_duration(value: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{value // timedelta(microseconds=1)} microseconds"


def duration_literal(value: timedelta) -> Column:
    """Create a day-time interval literal."""
    return F.expr(f"INTERVAL {format_duration(value)}")


def millis_between(start: Column, end: Column) -> Column:
    """Return the number of whole milliseconds from `start` to `end`."""
    return (_interval_to_seconds(end - start) * 1000).cast("bigint")


def time_bucket_index(ts: Column, bucket_seconds: int) -> Column:
    """Return the index of the time bucket of width `bucket_seconds` that contains `ts`."""
    elapsed_seconds = (ts - timestamp_literal(datetime.min)).cast("bigint")
    return F.call_function("div", elapsed_seconds, F.lit(bucket_seconds))


def to_instant(ts: Column) -> Column:
    """Convert a UTC wall-clock time to the `timestamp` type that watermarks require.

    A watermark starts at the Unix epoch and would drop earlier events, so values are shifted to
    count from the day before year 1. Counting from midnight keeps windows aligned with days.
    """
    return F.timestamp_seconds(
        _interval_to_seconds(ts - timestamp_literal(datetime.min)) + _SECONDS_PER_DAY
    )


def from_instant(instant: Column) -> Column:
    """Convert a result of `to_instant` back to a UTC wall-clock time."""
    microsecond = duration_literal(timedelta(microseconds=1))
    elapsed_micros = F.unix_micros(instant) - _SECONDS_PER_DAY * 1_000_000
    return timestamp_literal(datetime.min) + microsecond * elapsed_micros


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def days_in_month(date_col: Column | str) -> Column:
    """Return the number of days in the date's month."""
    return F.dayofmonth(F.last_day(date_col))


def year_start(year: Column) -> Column:
    """Return January 1 of `year`, clamping the year to the range 1 to 9999."""
    clamped_year = F.when(year < 1, 1).when(year > 9999, 9999).otherwise(year)
    return F.make_date(clamped_year, F.lit(1), F.lit(1))


def _interval_to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18,6)")
