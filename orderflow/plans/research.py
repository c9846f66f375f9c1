"""Research jobs: continuous prices, indicator lags and tests of an intraday strategy."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.sessions import local_date
from orderflow.operators import continuous, daily_signals, gates, strategy
from orderflow.operators.align import asof_daily
from orderflow.operators.daily import daily_ohlc
from orderflow.operators.lags import lag_scan
from orderflow.plans.charts import minute_bars
from orderflow.plans.daily import sheets_long, wide_long
from orderflow.plans.inputs import Inputs
from orderflow.session import stored_copy

LOOKBACK, THRESHOLD = 10, 4
DAILY_LOOKBACKS = (20, 60, 250)
GRID = list(product((5, 10, 20, 40, 80), (2, 4, 8, 16)))
OUT_OF_SAMPLE_START = dt.datetime(2024, 3, 1)
FIRST_TEST_WEEK = dt.date(2024, 1, 29)
NEW_YORK = "America/New_York"


def continuous_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back-adjusted one-minute bars of each instrument's successive front contracts."""
    inp = Inputs(spark, tables_dir)
    return continuous.continuous_bars(minute_bars(inp), inp.refs)


def indicator_lag_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of every instrument's daily returns with every indicator's changes, ten days either way."""
    inp = Inputs(spark, tables_dir)
    return lag_scan(daily_ohlc(sheets_long(inp), inp.refs), wide_long(inp))


def _regular_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous bars of regular hours, stored once for the replay and the dates it covers."""
    return stored_copy(continuous_bars(spark, tables_dir).where("session = 'RTH'"), "continuous_bars")


def _in_ticks(inp: Inputs, bars: DataFrame) -> DataFrame:
    """Bars with both prices, in ticks."""
    ticks = lambda price: F.round(F.col(price) / F.col("tick_size")).cast("bigint").alias(f"{price}_ticks")
    priced = bars.where("open is not null and close is not null").join(inp.refs.select("instrument_id", "tick_size"), "instrument_id")
    return priced.select("instrument_id", "date", "bar_time", ticks("open"), ticks("close"))


def _replay(inp: Inputs, bars: DataFrame, trials) -> DataFrame:
    """Trades of all ``trials`` over ``bars``, gated by the VIX known at each bar."""
    vix = wide_long(inp).where("series_id = 'vix_close'")
    gated = asof_daily(_in_ticks(inp, bars), strategy.calm_days(vix)).withColumn("calm", F.col("daily_value") == 1)
    return strategy.momentum_trades(gated, trials)


def intraday_strategy(spark: SparkSession, tables_dir: str, lookback: int = LOOKBACK, threshold: int = THRESHOLD) -> DataFrame:
    """Every trade of the momentum strategy, per instrument."""
    bars = continuous_bars(spark, tables_dir).where("session = 'RTH'")
    return _replay(Inputs(spark, tables_dir), bars, [(lookback, threshold)]).drop("lookback", "threshold")


def strategy_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All parameter pairs of the grid on every instrument, judged before and after the out-of-sample start."""
    bars = _regular_hours(spark, tables_dir)
    pairs = F.array(*[F.struct(F.lit(n).alias("lookback"), F.lit(t).alias("threshold")) for n, t in GRID])
    trials = bars.select("instrument_id").distinct().select("instrument_id", F.inline(pairs))
    return strategy.search_report(_replay(Inputs(spark, tables_dir), bars, GRID), trials, OUT_OF_SAMPLE_START)


def walk_forward_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameters chosen each week on the four weeks before, and their result in that week."""
    bars = _regular_hours(spark, tables_dir)
    trades = stored_copy(_replay(Inputs(spark, tables_dir), bars, GRID), "trial_trades")
    return strategy.walk_forward(trades, FIRST_TEST_WEEK, bars.agg(F.max("bar_time")).scalar())


def strategy_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each instrument's strategy result could be luck."""
    bars = _regular_hours(spark, tables_dir)
    trades = _replay(Inputs(spark, tables_dir), bars, [(LOOKBACK, THRESHOLD)])
    earned = trades.groupBy("instrument_id", local_date(F.col("exit_time"), NEW_YORK).alias("date")).agg(F.sum("net_ticks").alias("net"))
    daily = bars.select("instrument_id", "date").distinct().join(earned, ["instrument_id", "date"], "left").fillna(0, ["net"])
    return strategy.bootstrap_totals(daily)


def daily_strategy_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily indicator traded long and short on every instrument, and how likely luck alone makes the best as good."""
    inp = Inputs(spark, tables_dir)
    prices = daily_ohlc(sheets_long(inp), inp.refs).join(inp.refs.select("instrument_id", "tick_size"), "instrument_id")
    results = stored_copy(daily_signals.signal_results(prices, wide_long(inp), DAILY_LOOKBACKS), "signal_results")
    return daily_signals.trial_figures(results).join(daily_signals.selection_luck(results), list(daily_signals.TRIAL))


def regime_gate_test(spark: SparkSession, tables_dir: str, lookback: int = LOOKBACK, threshold: int = THRESHOLD) -> DataFrame:
    """The intraday strategy under every daily indicator's gate, against the same gate shifted in time."""
    inp = Inputs(spark, tables_dir)
    bars = _in_ticks(inp, continuous_bars(spark, tables_dir).where("session = 'RTH'"))
    outcomes = stored_copy(gates.day_outcomes(bars, lookback, threshold), "day_outcomes")
    return gates.gate_report(outcomes, wide_long(inp))
