"""Time expressions: wall-clock delays, UTC days and validity windows.

Flight times are local wall-clock values without a zone: a date plus an
``HH:MM:SS`` text.  Delays are differences of wall-clock moments, so they are
computed from day numbers and seconds of day, independent of the session time
zone.  Instants (``TIMESTAMP``) are turned into UTC days and hours from epoch
microseconds, again independent of the session zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_OF_DAY_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"
CLOCK_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])$"
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_of_day_seconds(c: Column | str) -> Column:
    """Seconds since midnight of an ``HH:MM:SS`` text; null when malformed."""
    t = _col(c)
    ok = t.rlike(TIME_OF_DAY_PATTERN)
    h = F.regexp_extract(t, TIME_OF_DAY_PATTERN, 1).cast("int")
    m = F.regexp_extract(t, TIME_OF_DAY_PATTERN, 2).cast("int")
    s = F.regexp_extract(t, TIME_OF_DAY_PATTERN, 3).cast("int")
    return F.when(ok, h * 3600 + m * 60 + s)


def wall_clock_seconds(date_col: Column | str, time_col: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a local date and ``HH:MM:SS`` time."""
    return F.unix_date(_col(date_col)).cast("bigint") * 86400 + time_of_day_seconds(time_col)


def delay_minutes(
    sched_date: Column | str, sched_time: Column | str, actual_date: Column | str, actual_time: Column | str
) -> Column:
    """Actual minus scheduled in whole minutes; negative when early, null when a part is null.

    A 23:50 departure that leaves at 00:05 the next day is 15.
    """
    diff = wall_clock_seconds(actual_date, actual_time) - wall_clock_seconds(sched_date, sched_time)
    return (diff / 60).cast("int")


def clock_minutes(c: Column | str) -> Column:
    """Minutes since midnight of an ``H:MM`` or ``HH:MM`` text; null when malformed."""
    t = _col(c)
    ok = t.rlike(CLOCK_PATTERN)
    h = F.regexp_extract(t, CLOCK_PATTERN, 1).cast("int")
    m = F.regexp_extract(t, CLOCK_PATTERN, 2).cast("int")
    return F.when(ok, h * 60 + m)


def journey_minutes(c: str) -> Column:
    """Minutes of an ISO 8601 duration such as ``PT2H35M`` (null when malformed)."""
    pattern = r"^PT(?:([0-9]+)H)?(?:([0-9]+)M)?$"
    ok = F.col(c).rlike(pattern) & (F.col(c) != "PT")
    hours = F.coalesce(F.regexp_extract(c, pattern, 1).try_cast("int"), F.lit(0))
    minutes = F.coalesce(F.regexp_extract(c, pattern, 2).try_cast("int"), F.lit(0))
    return F.when(ok, hours * 60 + minutes)


def wrapped_minutes(diff: Column) -> Column:
    """Move a minute difference into ``[-720, 720)`` by whole days."""
    return F.pmod(diff + F.lit(720), F.lit(1440)) - F.lit(720)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of an instant (the storage partition of time-stamped tables)."""
    return F.trunc(utc_day(ts), "month")


def plus_minutes(ts: Column | str, minutes: int) -> Column:
    """An instant ``minutes`` later (exact, no calendar arithmetic)."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(minutes * MICROS_PER_MINUTE))


def local_to_utc(date_col: Column | str, time_col: Column | str, zone_col: Column | str) -> Column:
    """UTC instant of a local date and ``HH:MM:SS`` time in an IANA zone.

    Daylight-saving rules apply: a time in a spring-forward gap moves forward
    by the gap, and an ambiguous autumn time takes the earlier offset.  The
    zone must be valid; callers null out unknown zones first.
    """
    d = _col(date_col)
    secs = time_of_day_seconds(time_col)
    return F.make_timestamp(
        F.year(d),
        F.month(d),
        F.dayofmonth(d),
        (secs / 3600).cast("int"),
        ((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("decimal(16,6)"),
        _col(zone_col),
    )


def utc_instant(text: str) -> Column:
    """A literal instant from ISO text read as UTC (``2024-12-01 12:00:00``)."""
    t = datetime.fromisoformat(text)
    seconds = F.lit(t.second + t.microsecond / 1e6).cast("decimal(16,6)")
    return F.make_timestamp(
        F.lit(t.year), F.lit(t.month), F.lit(t.day), F.lit(t.hour), F.lit(t.minute), seconds, F.lit("UTC")
    )
