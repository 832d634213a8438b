"""Date and time arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    from_utc_timestamp,
    lit,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_year(timestamp: Column | str) -> Column:
    return year(utc_date(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_midnight(day: Column | str) -> Column:
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def month_start(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Truncate ``timestamp`` to the start of its calendar month in ``time_zone``."""
    local_time = from_utc_timestamp(timestamp, time_zone)
    return to_utc_timestamp(utc_midnight(utc_month(local_time)), time_zone)


def days_before(day: date, timestamp: Column | str) -> Column:
    """Return the number of days from the timestamp's UTC date to ``day``."""
    return datediff(lit(day), utc_date(timestamp))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def within_days(start: Column | str, timestamp: Column | str, days: int) -> Column:
    """Check whether ``timestamp`` is in the half-open interval ``[start, start + days * 24h)``."""
    return micros_between(start, timestamp).between(0, days * MICROS_PER_DAY - 1)
