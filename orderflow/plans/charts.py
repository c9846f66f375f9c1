"""Chart-ready tables: candles at other intervals, running delta, blended flow, daily context.

Inputs are the one-minute tables, derived here from the delivered tables in
the same plan (no intermediate write); on a store they would be read from
their partitions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.accuracy import delta_accuracy
from orderflow.operators.align import asof_daily
from orderflow.operators.bars import bars_1m
from orderflow.operators.blend import blend_metrics
from orderflow.operators.canonical import canonical_bars, canonical_trades
from orderflow.operators.flow import cvd_1m, footprint_1m
from orderflow.operators.proxy import cvd_proxy_1m, footprint_proxy_1m
from orderflow.operators import resample
from orderflow.plans.daily import sheets_long
from orderflow.plans.inputs import Inputs


def minute_bars(inp: Inputs) -> DataFrame:
    return bars_1m(canonical_bars(inp.second_bars, inp.catalog, inp.refs))


def minute_footprint(inp: Inputs, buy_code: int = 1) -> DataFrame:
    return footprint_1m(canonical_trades(inp.tape, inp.catalog, inp.refs), buy_code)


def minute_cvd(inp: Inputs, buy_code: int = 1) -> DataFrame:
    return cvd_1m(canonical_trades(inp.tape, inp.catalog, inp.refs), buy_code)


def resample_bars(spark: SparkSession, tables_dir: str, interval_minutes: int = 5, offset_minutes: int = 0):
    """N-minute candles from one-minute bars."""
    return resample.resample_bars(minute_bars(Inputs(spark, tables_dir)), interval_minutes, offset_minutes)


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily candle per instrument, session, partition date and symbol."""
    return resample.daily_bars(minute_bars(Inputs(spark, tables_dir)))


def resample_footprint(spark: SparkSession, tables_dir: str, interval_minutes: int = 30, offset_minutes: int = 0):
    """Footprint over N-minute windows."""
    return resample.resample_footprint(minute_footprint(Inputs(spark, tables_dir)), interval_minutes, offset_minutes)


def cumulative_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running delta through each session day per instrument and symbol."""
    return resample.cumulative_delta(minute_cvd(Inputs(spark, tables_dir)))


def resample_cvd(spark: SparkSession, tables_dir: str, interval_minutes: int = 5, offset_minutes: int = 0):
    """Delta at the candle interval."""
    return resample.resample_cvd(minute_cvd(Inputs(spark, tables_dir)), interval_minutes, offset_minutes)


def blend_footprint(spark: SparkSession, tables_dir: str, mode: str = "real_then_proxy") -> DataFrame:
    """Footprint from trades where a UTC day has any, else estimated from bars."""
    inp = Inputs(spark, tables_dir)
    proxy = footprint_proxy_1m(canonical_bars(inp.second_bars, inp.catalog, inp.refs))
    return blend_metrics(minute_footprint(inp), proxy, mode)


def blend_cvd(spark: SparkSession, tables_dir: str, mode: str = "real_then_proxy") -> DataFrame:
    """Delta from trades where a UTC day has any, else estimated from bars."""
    inp = Inputs(spark, tables_dir)
    proxy = cvd_proxy_1m(canonical_bars(inp.second_bars, inp.catalog, inp.refs))
    return blend_metrics(minute_cvd(inp), proxy, mode)


def proxy_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of the delta estimated from bars with the delta from trades, per instrument and session."""
    inp = Inputs(spark, tables_dir)
    return delta_accuracy(minute_cvd(inp), cvd_proxy_1m(canonical_bars(inp.second_bars, inp.catalog, inp.refs)))


def candles_with_delta(spark: SparkSession, tables_dir: str, interval_minutes: int = 5) -> DataFrame:
    """N-minute candles with the same window's trade delta, for chart overlays."""
    inp = Inputs(spark, tables_dir)
    candles = resample.resample_bars(minute_bars(inp), interval_minutes)
    delta = resample.resample_cvd(minute_cvd(inp), interval_minutes)
    return resample.candles_with_delta(candles, delta)


def asof_daily_bars(spark: SparkSession, tables_dir: str, instrument_id: str = "ES", series_id: str = "SPX|close",
                    lag_days: int = 1) -> DataFrame:
    """One-minute bars of an instrument with the latest daily value known at each bar."""
    inp = Inputs(spark, tables_dir)
    bars = minute_bars(inp).where(F.col("instrument_id") == instrument_id)
    series = sheets_long(inp).where(F.col("series_id") == series_id).select("series_id", "date", "value")
    return asof_daily(bars, series, lag_days)
