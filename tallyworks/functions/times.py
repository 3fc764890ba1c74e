"""UTC calendar arithmetic on epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_date,
)

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_start(epoch_ms: Column, period_ms: int) -> Column:
    """Floor ``epoch_ms`` to the start of its epoch-aligned period."""
    return epoch_ms - pmod(epoch_ms, lit(period_ms))


def period_number(epoch_ms: Column, period_ms: int) -> Column:
    """Return the zero-based index of the period containing ``epoch_ms``, from the epoch."""
    return call_function(
        "div", period_start(epoch_ms, period_ms), lit(period_ms).cast("bigint")
    )


def period_of_day(epoch_ms: Column, period_ms: int) -> Column:
    """Return the zero-based index of the period containing ``epoch_ms``, from midnight UTC."""
    return period_number(pmod(epoch_ms, lit(DAY)), period_ms).cast("int")


def utc_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(period_number(epoch_ms, DAY).cast("int"))


def utc_month(epoch_ms: Column) -> Column:
    """Return the first day of the UTC month containing ``epoch_ms``."""
    return trunc(utc_day(epoch_ms), "month")


def day_start(day: Column) -> Column:
    """Convert a date to epoch milliseconds at 00:00 UTC."""
    return unix_date(day).cast("bigint") * DAY
