"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    month,
    pmod,
    rint,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    weekday,
    year,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the Unix epoch."""
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal that is independent of the system time zone and calendar."""
    return timestamp_micros(lit(to_micros(timestamp)))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide an integer column. Exact for epoch microseconds in any four-digit year."""
    return rint((dividend - pmod(dividend, lit(divisor))) / divisor).cast("bigint")


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor_div(unix_micros(timestamp), MICROS_PER_HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(epoch_hour(timestamp), lit(24)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def day_of_week(timestamp: Column | str) -> Column:
    """Return the UTC weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(timestamp)) + 1


def utc_day_start(date: Column) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_micros(unix_date(date).cast("bigint") * MICROS_PER_DAY)


def utc_month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC month."""
    return utc_day_start(trunc(utc_date(timestamp), "month"))


def month_index(date: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return year(date) * 12 + month(date)


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year."""
    return year(utc_date(timestamp))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds. Sums of whole seconds are order-independent."""
    return micros_between(start, end) / MICROS_PER_SECOND


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional hours."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of complete 24-hour periods from ``start`` to ``end``."""
    return floor_div(micros_between(start, end), MICROS_PER_DAY).cast("int")


def period_index(timestamp: Column | str, period_days: int) -> Column:
    """Return the timestamp's bucket index, using epoch-aligned buckets of ``period_days`` days."""
    return floor_div(unix_micros(timestamp), period_days * MICROS_PER_DAY)
