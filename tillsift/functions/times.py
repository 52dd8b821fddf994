"""Timestamp parsing and date helpers. Source timestamps have no time zone and are interpreted as UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    raise_error,
    rpad,
    substring,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    unix_timestamp,
    when,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# yyyy-MM-ddTHH:mm:ss. A cast alone would also accept date-only values, time zones and unpadded fields.
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def _epoch_seconds(text: Column) -> Column:
    # Casting to timestamp_ntz avoids a per-row time zone lookup when converting to epoch seconds.
    return unix_timestamp(text.try_cast("timestamp_ntz"))


def order_time(text: Column) -> Column:
    """Parse a `yyyy-MM-ddTHH:mm:ss` timestamp, returning null for other formats and invalid dates."""
    return when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"),
        timestamp_seconds(_epoch_seconds(text)),
    )


def parse_order_time_strict(text: Column) -> Column:
    """Parse like `order_time`, but fail the job on invalid input. Nulls pass through."""
    error_message = concat(lit("Not a yyyy-MM-ddTHH:mm:ss time: "), text)
    return coalesce(
        order_time(text),
        when(text.isNotNull(), raise_error(error_message)).cast("timestamp"),
    )


def payment_time(text: Column) -> Column:
    """Parse like `order_time`, but allow up to six fractional-second digits."""
    seconds = _epoch_seconds(substring(text, 1, 19))
    micros = rpad(substring(text, 21, 6), 6, "0").try_cast("int")
    is_well_formed = text.rlike(rf"\A{_TIMESTAMP_PATTERN}(?:\.\d{{1,6}})?\z")
    return when(is_well_formed, timestamp_micros(seconds * MICROS_PER_SECOND + micros))


def as_utc(naive_time: Column) -> Column:
    """Interpret a date or timezone-naive timestamp as a UTC timestamp."""
    return concat(naive_time.cast("timestamp_ntz").cast("string"), lit("Z")).cast(
        "timestamp"
    )


def period_number(timestamp: Column, seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_year(timestamp: Column) -> Column:
    """Return the timestamp's UTC year."""
    return year(utc_date(timestamp))


def utc_hour(timestamp: Column) -> Column:
    """Return the timestamp's UTC hour, from 0 to 23."""
    return pmod(period_number(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def month_number(date: Column) -> Column:
    """Return a month index that increases by one each calendar month, across years."""
    return year(date) * 12 + month(date)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from `start` to `end`, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)
