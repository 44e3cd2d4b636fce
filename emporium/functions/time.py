"""Calendar keys and durations in UTC, independent of the session time zone.

Periods are computed from epoch seconds, so a purchase always falls on its UTC
calendar day whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, as a DATE."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_week(ts: Column) -> Column:
    """The Monday on or before the UTC purchase day (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days - F.pmod(days + F.lit(3), F.lit(7)))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(utc_day(ts), "month")


def utc_year(ts: Column) -> Column:
    """January 1 of the UTC calendar year."""
    return F.trunc(utc_day(ts), "year")


def duration_days(start: Column, end: Column) -> Column:
    """Whole epoch seconds from ``start`` to ``end`` over 86400, rounded half up to 2 decimals.

    Null when either side is null or the difference is negative; zero is kept.
    """
    secs = F.unix_seconds(end) - F.unix_seconds(start)
    days = F.round(secs.cast("decimal(20,0)") / F.lit(SECONDS_PER_DAY), 2)
    return F.when(secs >= 0, days.cast("double"))


# Accepted text forms of a timestamp in raw files, read as UTC.
DATE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def parse_utc_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` as a UTC instant; anything else is null."""
    s = F.trim(text)
    full = F.when(s.rlike(DATE_TIME_PATTERN), s).when(s.rlike(DATE_PATTERN), F.concat(s, F.lit(" 00:00:00")))
    return F.try_to_timestamp(F.concat(full, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))

