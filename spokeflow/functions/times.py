"""Parse, format and bucket timestamps. All dates and hours are UTC; durations are microseconds."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.functions.numbers import floor_div, truncating_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The accepted formats. Spark's cast is far more lenient, so it only validates calendar values.
TRIP_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?(?:\.\d{1,6})?\z"
EVENT_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"


def to_micros(duration: timedelta) -> int:
    """Convert a timedelta to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return F.lit(dt.isoformat()).cast("timestamp")


def _parse_as_utc(naive_text: Column) -> Column:
    return F.concat(naive_text, F.lit("Z")).try_cast("timestamp")


def trip_instant(text: Column) -> Column:
    """Parse a trip file timestamp, ``YYYY-M-D h:m:s[.ffffff]``, as UTC; null if invalid."""
    return F.when(text.rlike(TRIP_TIME_PATTERN), _parse_as_utc(text))


def event_instant(text: Column) -> Column:
    """Parse an event time, ``YYYY-MM-DDThh:mm:ss[.ffffff]`` plus a UTC offset; null if invalid."""
    # The cast only supports offsets up to 18 hours; larger ones are subtracted manually.
    local_time = _parse_as_utc(F.left(text, F.length(text) - 6))
    minutes = text.substr(-5, 2).try_cast("long") * 60 + text.substr(-2, 2).try_cast(
        "long"
    )
    to_utc = F.when(text.substr(-6, 1) == "+", -MINUTE).when(
        text.substr(-6, 1) == "-", MINUTE
    )
    instant = F.coalesce(
        text.try_cast("timestamp"), shift_timestamp(local_time, minutes * to_utc)
    )
    return F.when(text.rlike(EVENT_TIME_PATTERN), instant)


def event_time_text(instant: Column | str) -> Column:
    """Format an event time with six fractional digits (omitted if all zero) and ``+00:00``."""
    text = F.overlay(to_utc_ntz(instant).cast("string"), F.lit("T"), 11)
    padded = F.when(F.unix_micros(instant) % SECOND == 0, text).otherwise(
        F.rpad(text, 26, "0")
    )
    return F.concat(padded, F.lit("+00:00"))


def shift_timestamp(instant: Column | str, offset_micros: Column | int) -> Column:
    """Add ``offset_micros`` to the timestamp."""
    return F.timestamp_micros(F.unix_micros(instant) + offset_micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in whole seconds, truncated toward zero."""
    return truncating_div(micros_between(start, end), SECOND)


def time_bucket(instant: Column | str, width_micros: Column | int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor_div(F.unix_micros(instant), width_micros)


def hour_start(instant: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.timestamp_micros(time_bucket(instant, HOUR) * HOUR)


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert the timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def hour_of_day(instant: Column | str) -> Column:
    """Return the hour, from 0 to 23."""
    return F.pmod(time_bucket(instant, HOUR), F.lit(24)).cast("int")


def iso_weekday(instant: Column | str) -> Column:
    """Return the day of the week, from 1 for Monday to 7 for Sunday."""
    return F.weekday(utc_date(instant)) + 1


def week_start(instant: Column | str) -> Column:
    """Return the date of the Monday that starts the week."""
    return F.trunc(utc_date(instant), "week")


def month_start(instant: Column | str) -> Column:
    """Return the date of the first day of the month."""
    return F.trunc(utc_date(instant), "month")


def weekday_weekend_hour(instant: Column | str) -> Column:
    """Return the hour of the day as 0 to 23 on weekdays and 24 to 47 on weekends."""
    return hour_of_day(instant) + F.when(iso_weekday(instant) > 5, 24).otherwise(0)
