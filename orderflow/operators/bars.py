"""One-minute OHLCV bars from one-second bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = ["instrument_id", "session", "date"]

BAR_1M_COLUMNS = (
    "instrument_id", "session", "date", "bar_time", "symbol", "open", "high", "low", "close", "volume", "tick_count",
)


def first_present(value: str, order: str) -> Column:
    """Value at the smallest ``order`` among rows where ``value`` is not NULL."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def last_present(value: str, order: str) -> Column:
    """Value at the largest ``order`` among rows where ``value`` is not NULL."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def _place(value: str, second: Column) -> Column:
    """Order of a price within its minute, by second and then by price, as one whole number; NULL for a NULL price.

    A number, unlike a struct, lets Spark aggregate by hash without sorting.  Prices keep their order to a billionth below 67 million.
    """
    most = float(1 << 56)
    scaled = F.greatest(F.lit(-most), F.least(F.round(F.col(value) * F.lit(float(1 << 30))), F.lit(most - 8)))
    return F.when(F.col(value).isNotNull(), F.shiftleft(second.cast("long"), 57) + scaled.cast("long") + F.lit(1 << 56))


def bars_1m(seconds: DataFrame) -> DataFrame:
    """Per K, UTC minute and symbol: open, high, low, close, volume and tick count.

    Open is the open of the earliest second with an open, close the close of
    the latest second with a close; a second delivered twice is a tie, broken
    by the smaller open and the larger close, so rebuilds give equal rows.  ``tick_count`` counts one-second rows,
    repeats included.  Spreads are kept; empty minutes get no row.
    """
    rows = seconds.withColumn("bar_time", F.date_trunc("minute", "ts_event"))
    second = F.second("ts_event")
    return rows.groupBy(*K, "bar_time", "symbol").agg(
        F.min_by("open", _place("open", second)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", _place("close", second)).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("tick_count"),
    ).select(*BAR_1M_COLUMNS)
