"""Date and time functions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyworks.functions.numbers import floor_div, floor_to

HOUR_S = 3600
DAY_S = 24 * HOUR_S


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(timestamp), HOUR_S))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), DAY_S).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def gap_exceeds(later: Column, earlier: Column, seconds: int) -> Column:
    """Check whether `later` is more than `seconds` after `earlier`, at microsecond precision."""
    return F.unix_micros(later) - F.unix_micros(earlier) > seconds * 1_000_000
