"""Epoch-millisecond conversions and calendar parts, independent of the session time zone.

Event times are epoch milliseconds.  They are turned into UTC wall-clock values of type
``timestamp_ntz`` by adding to the epoch, so neither the session time zone nor the
machine's clock setting changes a result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ms_to_timestamp(ts: Column) -> Column:
    """UTC wall clock with milliseconds kept: 1541107053796 -> 2018-11-01 21:17:33.796."""
    return F.timestamp_add("MILLISECOND", ts, _epoch())


def ms_to_second(ts: Column) -> Column:
    """UTC wall clock truncated to the whole second: 1541107053796 -> 2018-11-01 21:17:33."""
    return F.timestamp_add("MILLISECOND", ts - F.pmod(ts, F.lit(1000)), _epoch())


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.to_date(ms_to_timestamp(ts))


def weekday_index(t: Column) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(t)


def weekday_name(t: Column) -> Column:
    """Three-letter English weekday name, 'Mon' ... 'Sun'."""
    return F.date_format(t, "E")


def calendar_parts(t: Column) -> list[Column]:
    """hour, day of month, ISO 8601 week, month and calendar year of a wall-clock time.

    The year is the calendar year, not the ISO week-year: 2018-12-31 is week 1 of 2018.
    """
    return [F.hour(t).alias("hour"), F.dayofmonth(t).alias("day"), F.weekofyear(t).alias("week"),
            F.month(t).alias("month"), F.year(t).alias("year")]
