"""UTC date and time functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``, rounded down."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY_MICROS).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_day(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_micros(period_number(timestamp, HOUR_MICROS) * HOUR_MICROS)
