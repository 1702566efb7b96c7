"""UTC date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    return F.rint(
        (epoch_micros - F.pmod(epoch_micros, F.lit(period_micros))) / period_micros
    ).cast("bigint")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, MICROS_PER_DAY))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds. Unlike calendar arithmetic, this is unaffected by DST."""
    return F.unix_micros(end) - F.unix_micros(start)
