"""Expressions for timezone-naive timestamps.

Order timestamps have no time zone and are stored as ``timestamp_ntz``. ``date_format``, ``date_trunc`` and
``unix_timestamp`` convert them using the session time zone, which shifts any timestamp that falls in a
daylight-saving gap. These expressions avoid those functions, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    day,
    expr,
    floor,
    hour,
    lit,
    lpad,
    month,
    regexp_extract,
    replace,
    rpad,
    unix_micros,
    weekday,
    when,
    year,
)

SECONDS_PER_MINUTE = 60
HOUR = 60 * SECONDS_PER_MINUTE
DAY = 24 * HOUR

ARRIVAL_PARTITIONS = ("YEAR", "MONTH", "DAY", "HOUR")

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_WITH_SECONDS = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_WITHOUT_SECONDS = r"(?:[T ]\d\d:\d\d)?(?= *\z)"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)?"
_ISO_TIME = rf"\A *({_DATE}(?:{_WITH_SECONDS}|{_WITHOUT_SECONDS})){_ZONE} *\z"

_CALENDAR_START = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as ``timestamp_ntz``. Return null if it is invalid.

    A date without a time parses as midnight, and a UTC offset after the seconds is ignored. The regex rejects
    partial or unpadded dates that a plain cast would accept, such as ``2026`` or ``2026-3-1``.
    """
    return regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")


def iso_timestamp(time: Column) -> Column:
    """Format a timestamp as ISO 8601 without an offset, with six fractional digits unless the fraction is zero."""
    text = replace(time.cast("string"), lit(" "), lit("T"))
    return when(
        text.contains("."), rpad(text, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
    ).otherwise(text)


def order_date(time: Column) -> Column:
    """Return the date as a ``yyyy-MM-dd`` string."""
    return time.cast("date").cast("string")


def order_hour(time: Column) -> Column:
    """Return the hour as a zero-padded string from ``00`` to ``23``."""
    return _zero_pad(hour(time), 2)


def hour_of_day(time: Column) -> Column:
    """Return the hour as an integer from 0 to 23."""
    return hour(time)


def week_start(time: Column) -> Column:
    """Return the Monday on or before a timestamp or date."""
    date = time.cast("date")
    return date_sub(date, weekday(date))


def arrival_partitions(time: Column) -> dict[str, Column]:
    """Return the raw zone's zero-padded partition values for an arrival timestamp."""
    parts = (
        _zero_pad(year(time), 4),
        _zero_pad(month(time), 2),
        _zero_pad(day(time), 2),
        order_hour(time),
    )
    return dict(zip(ARRIVAL_PARTITIONS, parts, strict=True))


def to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return expr(_UNIX_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(instant)


def interval(seconds: int) -> Column:
    """Return an interval literal for the given number of seconds."""
    return expr(f"INTERVAL {seconds:d} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor((end - start).cast("decimal(18,6)")).cast("long")


def time_bucket(time: Column, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from 0001-01-01."""
    return floor((time - expr(_CALENDAR_START)).cast("long") / seconds)


def time_bucket_start(time: Column, seconds: int) -> Column:
    """Truncate a timestamp to the start of its bucket, such as the minute or hour."""
    return expr(_CALENDAR_START) + interval(seconds) * time_bucket(time, seconds)


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
