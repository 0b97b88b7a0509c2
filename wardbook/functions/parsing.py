"""Parse keys, timestamps and coordinates from trimmed text. Unparseable values become null.

Spark's casts accept more than the feed's format allows (``40.7d``, time zone suffixes, fractional
seconds), so values are validated with a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, when

_YEAR = r"(?!0000)\d{4}"
_ISO_DAY = rf"{_YEAR}-\d\d?-\d\d?"
_US_DAY = rf"\d\d?/\d\d?/{_YEAR}"
_MINUTES_SECONDS = r":[0-5]?\d:[0-5]?\d"

# Supported timestamp formats. A US timestamp is treated as 24-hour when its hour already agrees
# with the AM/PM marker, and as 12-hour when the marker requires a 12-hour shift.
_ISO_TIME = rf"^{_ISO_DAY}[ T]\d\d?{_MINUTES_SECONDS}\z"
_DATE_ONLY = rf"^{_ISO_DAY}\z"
_US_24_HOUR = rf"(?i)^{_US_DAY} ((0?\d|1[01]){_MINUTES_SECONDS} AM|(1[2-9]|2[0-3]){_MINUTES_SECONDS} PM)\z"
_US_ANY_HOUR = rf"(?i)^{_US_DAY} ((0?\d|1[0-2]){_MINUTES_SECONDS} AM|(?!0+:)\d\d?{_MINUTES_SECONDS} PM)\z"

_INTEGER = r"^[+-]?\d++\z"
_NUMBER = r"(?i)^[+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|inf|infinity)\z"
_NOT_A_NUMBER = r"(?i)^[+-]?nan\z"


def parse_key(text: Column) -> Column:
    """Parse a bigint from ASCII digits. Accepts ``+5`` and ``007``, but not ``1.0`` or ``1e3``."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_coordinate(text: Column) -> Column:
    """Parse a decimal number, infinity or NaN as a double."""
    return when(text.rlike(_NUMBER), text.try_cast("double")).when(
        text.rlike(_NOT_A_NUMBER), float("nan")
    )


def parse_time(text: Column, strict: bool = False) -> Column:
    """Parse a UTC timestamp in a supported format; ``strict`` rejects date-only and 12-hour values.

    Each format is rewritten as an ISO string with an offset, which makes the result independent of
    the session time zone and also applies the AM/PM shift for 12-hour times.
    """
    us_as_iso = regexp_replace(text, r"^(\d+)/(\d+)/(\d+) (\S+) ..", "$3-$1-$2 $4")
    us_offset = (
        when(text.rlike(_US_24_HOUR), "Z")
        .when(text.contains(" 12:"), "+12:00")
        .otherwise("-12:00")
    )
    iso = when(text.rlike(_ISO_TIME), concat(text, lit("Z"))).when(
        text.rlike(_US_24_HOUR if strict else _US_ANY_HOUR),
        concat(us_as_iso, us_offset),
    )
    if not strict:
        iso = iso.when(text.rlike(_DATE_ONLY), concat(text, lit(" 00:00:00Z")))
    return iso.try_cast("timestamp")


def detect_time_format(text: Column, parsed_time: Column) -> Column:
    """Return the name of the timestamp format of ``text``, given its parsed value."""
    return (
        when(text.isNull() | (text == ""), "blank")
        .when(parsed_time.isNull(), "unreadable")
        .when(text.rlike(_US_24_HOUR), "us_24")
        .when(text.contains("/"), "us_12")
        .when(text.contains("T"), "t")
        .when(text.contains(" "), "space")
        .otherwise("date_only")
    )
