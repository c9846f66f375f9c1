"""Read-time rollups of the one-minute tables: candles, footprints and delta at other intervals.

Windows are fixed widths aligned to the UTC epoch plus an offset; a window
never mixes partition dates, since the date column stays in the grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.time import bucket_start
from orderflow.operators.bars import BAR_1M_COLUMNS, first_present, last_present
from orderflow.operators.flow import CVD_COLUMNS, FOOTPRINT_COLUMNS

K = ["instrument_id", "session", "date"]


def _seconds(interval_minutes: int) -> int:
    if interval_minutes <= 0:
        raise ValueError("interval must be a positive number of minutes")
    return int(interval_minutes) * 60


def resample_bars(bars: DataFrame, interval_minutes: int = 5, offset_minutes: int = 0) -> DataFrame:
    """N-minute candles from one-minute bars; ``tick_count`` is summed."""
    rows = bars.withColumn("_window", bucket_start(F.col("bar_time"), _seconds(interval_minutes), offset_minutes * 60))
    out = rows.groupBy(*K, "_window", "symbol").agg(
        first_present("open", "bar_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_present("close", "bar_time").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("tick_count").cast("int").alias("tick_count"),
    )
    return out.withColumnRenamed("_window", "bar_time").select(*BAR_1M_COLUMNS)


def daily_bars(bars: DataFrame) -> DataFrame:
    """One candle per K and symbol (the partition date), with the number of minutes."""
    return bars.groupBy(*K, "symbol").agg(
        first_present("open", "bar_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_present("close", "bar_time").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("tick_count").cast("long").alias("tick_count"),
        F.count(F.lit(1)).alias("n_minutes"),
    )


def resample_footprint(footprint: DataFrame, interval_minutes: int = 30, offset_minutes: int = 0) -> DataFrame:
    """Buy and sell at each price over N-minute windows (sums ignore NULLs; all NULL stays NULL)."""
    rows = footprint.withColumn(
        "_window", bucket_start(F.col("bar_time"), _seconds(interval_minutes), offset_minutes * 60)
    )
    out = rows.groupBy(*K, "_window", "symbol", "price").agg(
        F.sum("buy_volume").alias("buy_volume"),
        F.sum("sell_volume").alias("sell_volume"),
        F.sum("trade_count").cast("int").alias("trade_count"),
    )
    return out.withColumnRenamed("_window", "bar_time").select(*FOOTPRINT_COLUMNS)


def resample_cvd(cvd: DataFrame, interval_minutes: int = 5, offset_minutes: int = 0) -> DataFrame:
    """Delta at the candle interval; NULL volumes count as 0, so one-sided minutes count."""
    rows = cvd.withColumn("_window", bucket_start(F.col("bar_time"), _seconds(interval_minutes), offset_minutes * 60))
    out = rows.groupBy(*K, "_window", "symbol").agg(
        F.sum(F.coalesce("buy_volume", F.lit(0))).cast("long").alias("buy_volume"),
        F.sum(F.coalesce("sell_volume", F.lit(0))).cast("long").alias("sell_volume"),
        F.sum("trade_count").cast("int").alias("trade_count"),
    )
    out = out.withColumn("delta", F.col("buy_volume") - F.col("sell_volume"))
    return out.withColumnRenamed("_window", "bar_time").select(*CVD_COLUMNS)


def cumulative_delta(cvd: DataFrame) -> DataFrame:
    """Running delta through each session day per instrument and symbol.

    delta0 = buy (0 if NULL) - sell (0 if NULL); the running sum restarts at
    each (instrument_id, session, date, symbol), so a window group is one
    symbol-day of minutes, bounded whatever the data size.
    """
    delta0 = (F.coalesce("buy_volume", F.lit(0)) - F.coalesce("sell_volume", F.lit(0))).cast("long")
    day = Window.partitionBy(*K, "symbol").orderBy("bar_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cvd.select(*K, "bar_time", "symbol", delta0.alias("delta0")).withColumn(
        "cum_delta", F.sum("delta0").over(day)
    )


def candles_with_delta(candles: DataFrame, delta: DataFrame) -> DataFrame:
    """Candles with the same window's buy, sell and delta; NULL where no trade row matches.

    Matched on instrument, session, window start and symbol only: candles
    carry New York partition dates and trade tables UTC dates.  A window over
    UTC midnight has a delta row for each date; they are summed first, so the
    join emits one row per candle.
    """
    side = delta.groupBy("instrument_id", "session", "bar_time", "symbol").agg(
        *(F.sum(c).alias(c) for c in ("buy_volume", "sell_volume", "delta"))
    )
    return candles.join(side, ["instrument_id", "session", "bar_time", "symbol"], "left").select(
        *BAR_1M_COLUMNS, "buy_volume", "sell_volume", "delta"
    )


BUBBLE_COLUMNS = (
    "instrument_id", "session", "bar_time", "symbol", "side", "n_prints", "total_size", "avg_price", "max_size",
    "first_ts", "last_ts",
)


def big_trade_bubbles(events: DataFrame, interval_minutes: int = 5, offset_minutes: int = 0) -> DataFrame:
    """Large prints rolled up per N-minute window, symbol and side: the bubble overlay of candles.

    ``events`` carries instrument_id, session and the event columns
    (ts_event, symbol, price, size, side).  Per group: the number of prints,
    their total size, the size-weighted price (NULL when the sizes sum to 0),
    the largest print and the first and last print time.  Windows use the
    same epoch alignment as ``resample_bars``, so a bubble row matches the
    candle on (instrument_id, session, bar_time, symbol).  The aggregate is
    combined map-side, so a busy symbol does not gather its prints in one task.
    """
    rows = events.withColumn(
        "_window", bucket_start(F.col("ts_event"), _seconds(interval_minutes), offset_minutes * 60)
    )
    out = rows.groupBy("instrument_id", "session", "_window", "symbol", "side").agg(
        F.count(F.lit(1)).cast("int").alias("n_prints"),
        F.sum("size").cast("long").alias("total_size"),
        F.sum(F.col("price") * F.col("size")).alias("_notional"),
        F.max("size").cast("long").alias("max_size"),
        F.min("ts_event").alias("first_ts"),
        F.max("ts_event").alias("last_ts"),
    )
    out = out.withColumn("avg_price", F.try_divide(F.col("_notional"), F.col("total_size").cast("double")))
    return out.withColumnRenamed("_window", "bar_time").select(*BUBBLE_COLUMNS)
