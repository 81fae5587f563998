"""Column expressions for weekend dates, date keys and epoch times."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKENDS_AHEAD = 4

_MICROS_PER_DAY = 86_400_000_000
# Valid epoch seconds, from the start of year 1 to the end of year 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def nth_friday(day: Column | str, weekend_no: Column) -> Column:
    """Return the n-th Friday strictly after ``day``."""
    return F.date_add(F.next_day(day, "Fri"), (weekend_no - 1) * 7)


def weekend_start(day: Column | str) -> Column:
    """Return the latest Friday on or before ``day``."""
    return F.date_sub(F.next_day(day, "Fri"), 7)


def weekend_number(pull_date: Column | str, travel_date: Column | str) -> Column:
    """Return a trip's weekend number relative to ``pull_date``. Inverse of :func:`nth_friday`."""
    return (
        F.datediff(F.next_day(travel_date, "Fri"), F.next_day(pull_date, "Fri")) / 7
    ).cast("int")


def days_since_friday(day: Column | str) -> Column:
    """Return the number of days since Friday: 0 for Friday, 2 for Sunday, 6 for Thursday."""
    return F.datediff(day, weekend_start(day))


def to_date_key(day: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)


def from_date_key(key: Column) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    return F.make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def departure_date() -> Column:
    """Return the UTC departure date of a quoted flight."""
    return from_date_key(F.col("date_departure_key"))


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.when(seconds.between(*_EPOCH_RANGE), F.timestamp_seconds(seconds))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, _MICROS_PER_DAY)) / _MICROS_PER_DAY).cast("int")
    )


def micros_after(timestamp: Column | str, delay: timedelta) -> Column:
    """Return ``timestamp + delay`` in epoch microseconds, unaffected by local clock changes such as DST."""
    return F.unix_micros(timestamp) + F.lit(delay // timedelta(microseconds=1))


def midnight_millis(day: Column | str) -> Column:
    """Return the start of ``day`` in UTC as epoch milliseconds."""
    return F.unix_date(day).cast("bigint") * (_MICROS_PER_DAY // 1000)
