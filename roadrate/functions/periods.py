"""UTC calendar periods that don't depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrate.functions.numbers import ColumnOrName

HOUR = 3600
DAY = 24 * HOUR

# Vehicle age is computed against a fixed year, not the current one, so prices are reproducible across reruns.
RATING_YEAR = 2025


def period_number(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(
        F.date_from_unix_date(period_number(timestamp, DAY).cast("int")), "month"
    )


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / (HOUR * 1e6)
