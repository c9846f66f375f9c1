"""As-of alignment of daily values to intraday bars, without look-ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.sessions import local_date
from orderflow.sources.tables import bounded_broadcast

#: Longer calendars are joined by shuffle; this many days are 270 years.
_MAX_BROADCAST_DAYS = 100_000


def asof_daily(bars: DataFrame, series: DataFrame, lag_days: int = 1, tz: str = "America/New_York") -> DataFrame:
    """Each bar gets the latest daily value already known at its bar_time, as daily_date and daily_value.

    A value dated d is known from 00:00 local time (``tz``) on d + lag_days.
    ``series`` has (series_id, date, value) of one series; when a date repeats,
    its largest value is used.  The series is spread to one row per calendar
    day, which the bars look up by their local date; a bar after the last of
    these days takes that day's value.
    """
    if lag_days < 0:
        raise ValueError("lag_days must not be negative")
    values = series.where(F.col("date").isNotNull()).groupBy("series_id", "date").agg(F.max("value").alias("daily_value"))
    following = F.lead("date").over(Window.partitionBy("series_id").orderBy("date"))
    spans = values.withColumn("until", F.coalesce(F.date_sub(following, 1), F.col("date")))
    days = spans.select(F.explode(F.sequence("date", "until")).alias("_day"), F.col("date").alias("daily_date"), "daily_value")
    last_day = values.agg(F.max("date")).scalar()
    day = F.date_sub(local_date(F.col("bar_time"), tz), lag_days)
    keyed = bars.withColumn("_day", F.when(day > last_day, last_day).otherwise(day))
    return keyed.join(bounded_broadcast(days, _MAX_BROADCAST_DAYS), "_day", "left").drop("_day")


def known_by_day(series: DataFrame, last_day: Column) -> DataFrame:
    """For every calendar day up to ``last_day``, the latest row of each series dated before it, with ``day`` in place of its ``date``.

    ``series`` has series_id, one row per date, and any other columns.
    """
    spans = series.withColumn("_following", F.lead("date").over(Window.partitionBy("series_id").orderBy("date")))
    spans = spans.withColumn("_until", F.coalesce("_following", last_day)).where("date < _until")
    days = F.explode(F.sequence(F.date_add("date", 1), "_until")).alias("day")
    return spans.select(days, *[c for c in series.columns if c != "date"])
