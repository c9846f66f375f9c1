"""Daily indicators traded as long-short signals, and how much of the best result is luck of the selection."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.align import known_by_day
from orderflow.operators.strategy import side_of_mean

TRIAL = ("instrument_id", "series_id", "lookback")


def signal_results(prices: DataFrame, series: DataFrame, lookbacks: tuple[int, ...]) -> DataFrame:
    """What each trial earns from every close to the next: instrument_id, series_id, lookback, date and result.

    ``prices`` has instrument_id, date, close and tick_size.  From a close on, a trial is long where the latest value dated before it lies
    above the mean of the latest ``lookback`` values, short where below, and out while there are fewer.  Each change of position costs a
    tick.  Closes that are missing or not positive are passed over.
    """
    by_date = Window.partitionBy("instrument_id").orderBy("date")
    steps = prices.where("close > 0").withColumn("_next", F.lead("close").over(by_date)).where("_next is not null")
    steps = steps.select("instrument_id", "date", (F.col("_next") / F.col("close") - 1).alias("_move"), (F.col("tick_size") / F.col("close")).alias("_cost"))
    in_order = Window.partitionBy("series_id").orderBy("date")

    def side(n: int):
        latest = in_order.rowsBetween(1 - n, Window.currentRow)
        return F.when(F.count("value").over(latest) == n, side_of_mean(F.col("value"), F.avg("value").over(latest))).otherwise(0).alias(f"_side{n}")

    values = series.groupBy("series_id", "date").agg(F.max("value").alias("value"))
    known = known_by_day(values.select("series_id", "date", *map(side, lookbacks)), steps.agg(F.max("date")).scalar())
    names = series.agg(F.collect_set("series_id")).scalar()
    held = steps.select("*", F.explode(names).alias("series_id")).join(known.withColumnRenamed("day", "date"), ["series_id", "date"], "left")
    trials = [F.struct(F.lit(n).alias("lookback"), F.coalesce(f"_side{n}", F.lit(0)).alias("_position")) for n in lookbacks]
    rows = held.select("instrument_id", "series_id", "date", "_move", "_cost", F.inline(F.array(*trials)))
    change = F.abs(F.col("_position") - F.lag("_position", 1, 0).over(Window.partitionBy(*TRIAL).orderBy("date")))
    return rows.select(*TRIAL, "date", (F.col("_position") * F.col("_move") - change * F.col("_cost")).alias("result"))


def trial_figures(results: DataFrame) -> DataFrame:
    """Per trial: the number and sum of its results, its yearly Sharpe ratio and the deepest fall of the running sum."""
    so_far = Window.partitionBy(*TRIAL).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = results.withColumn("_sum", F.sum("result").over(so_far))
    rows = rows.withColumn("_fall", F.greatest(F.lit(0.0), F.max("_sum").over(so_far)) - F.col("_sum"))
    sharpe = F.try_divide(F.avg("result"), F.stddev_samp("result")) * F.sqrt(F.lit(252))
    return rows.groupBy(*TRIAL).agg(
        F.count("result").alias("n_days"), F.sum("result").alias("total_return"),
        F.when(F.min("result") < F.max("result"), sharpe).alias("sharpe"), F.max("_fall").alias("max_drawdown"),
    )


def luck_of_the_best(results: np.ndarray, block_days: int, resamples: int, rng: np.random.Generator) -> np.ndarray:
    """For each column of ``results`` (days x trials), how often the best of all trials, made worthless, would reach its mean.

    Each trial is reduced by its own mean, and blocks of days in a row (the first day follows the last) are drawn for all trials together.
    """
    n, mean = len(results), results.mean(axis=0)
    sums = np.concatenate((np.zeros((1, len(mean))), np.cumsum(np.tile(results - mean, (2, 1)), axis=0)))
    blocks, rest = divmod(n, block_days)
    from_day = lambda length: sums[length : length + n] - sums[:n]
    totals = from_day(rest)[rng.integers(n, size=resamples)]
    for _ in range(blocks):
        totals += from_day(block_days)[rng.integers(n, size=resamples)]
    best = totals.max(axis=1) / n
    return (best[:, None] >= mean - 1e-12).mean(axis=0)  # equal but for rounding counts as reached


def selection_luck(results: DataFrame, block_days: int = 20, resamples: int = 20_000, seed: int = 1) -> DataFrame:
    """``luck_p`` per trial: the probability that the best of the instrument's trials does as well by luck alone.

    One group holds the daily results of one instrument's trials, whose size follows the calendar.  Equal seeds give equal rows.
    """

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        instrument = rows["instrument_id"].iloc[0]
        wide = rows.pivot(index="date", columns=["series_id", "lookback"], values="result").sort_index().sort_index(axis=1)
        rng = np.random.default_rng([seed, zlib.crc32(instrument.encode())])
        luck = luck_of_the_best(wide.to_numpy(), block_days, resamples, rng)
        return wide.columns.to_frame(index=False).assign(instrument_id=instrument, luck_p=luck)[[*TRIAL, "luck_p"]]

    return results.groupBy("instrument_id").applyInPandas(judge, "instrument_id string, series_id string, lookback int, luck_p double")
