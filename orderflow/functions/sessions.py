"""Local trading date and regular-hours test for UTC timestamps.

These assume the session time zone is UTC (see ``prepare_session``): the
shifted timestamp then reads as the local wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _local(ts: Column, tz) -> Column:
    return F.from_utc_timestamp(ts, tz if isinstance(tz, Column) else F.lit(tz))


def wall_clock(ts: Column, tz, zones=None) -> Column:
    """``ts`` read on the wall clock of zone ``tz`` (a name, or a column of names).

    With a zone column, ``zones`` lists the names it can hold: each becomes a
    literal branch, so a zone is resolved once per query rather than parsed
    again on every row.  A row whose zone is not listed gets NULL.
    """
    if isinstance(tz, Column) and zones:
        out = None
        for zone in zones:
            here = F.from_utc_timestamp(ts, F.lit(zone))
            out = F.when(tz == zone, here) if out is None else out.when(tz == zone, here)
        return out
    return _local(ts, tz)


def regular_hours_on_clock(local: Column, start_seconds: Column, end_seconds: Column) -> Column:
    """True on Monday to Friday of the wall clock ``local`` with its time of day in [start, end) seconds."""
    sod = F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)
    return (F.weekday(local) < 5) & (sod >= start_seconds) & (sod < end_seconds)


def local_date(ts: Column, tz) -> Column:
    """Calendar date of ``ts`` on the wall clock of zone ``tz`` (name or column)."""
    return F.to_date(_local(ts, tz))


def seconds_of_day(hhmm: Column) -> Column:
    """Seconds after midnight of an ``HH:MM`` (or ``HH:MM:SS``) text column."""
    parts = F.split(hhmm, ":")
    hours = parts.getItem(0).cast("int")
    minutes = parts.getItem(1).cast("int")
    seconds = F.coalesce(F.get(parts, 2).cast("int"), F.lit(0))
    return hours * 3600 + minutes * 60 + seconds


def in_regular_hours(ts: Column, tz, start_hhmm, end_hhmm) -> Column:
    """True on local Monday to Friday with local time in [start, end).

    Follows daylight saving through the zone rules; there is no holiday
    calendar.  The window cannot wrap midnight.
    """
    start = start_hhmm if isinstance(start_hhmm, Column) else F.lit(start_hhmm)
    end = end_hhmm if isinstance(end_hhmm, Column) else F.lit(end_hhmm)
    return regular_hours_on_clock(_local(ts, tz), seconds_of_day(start), seconds_of_day(end))
