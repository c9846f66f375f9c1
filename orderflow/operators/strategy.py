"""Replaying a momentum strategy over minute bars, and judging its results.

The strategy holds one contract long or short after a strong enough move over the last bars.  A volatility gate stops it from opening or
turning a holding while the market is nervous.  Every decision is filled at the next bar's open.  A trial is one pair of lookback (bars)
and threshold (ticks); all trials run in one pass over the bars.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRIAL = ("instrument_id", "lookback", "threshold")


def side_of_mean(value: Column, mean: Column) -> Column:
    """1 above the mean, -1 below it, and 0 where only rounding tells them apart, as in a series that stands still."""
    gap = value - mean
    return F.when(F.abs(gap) <= 1e-12 * F.greatest(F.abs(value), F.abs(mean)), 0).otherwise(F.signum(gap).cast("int"))


def calm_days(volatility: DataFrame, window: int = 63) -> DataFrame:
    """Daily series (series_id, date, value) turned into 1 where the value is at most the mean of the latest ``window``, else 0."""
    latest = Window.partitionBy("series_id").orderBy("date").rowsBetween(1 - window, Window.currentRow)
    return volatility.select("series_id", "date", (side_of_mean(F.col("value"), F.avg("value").over(latest)) <= 0).cast("double").alias("value"))


def wanted_position(move: Column, threshold: int) -> Column:
    """1, -1 or 0: the direction of a ``move`` of at least ``threshold`` ticks."""
    return F.when(move >= threshold, 1).when(move <= -threshold, -1).otherwise(0)


def momentum_trades(bars: DataFrame, trials: list[tuple[int, int]], cost: int = 1) -> DataFrame:
    """All trades of every (lookback, threshold) in ``trials``, per instrument.

    ``bars`` has instrument_id, bar_time, open_ticks, close_ticks and calm
    (whether the gate is open).  After a bar the strategy wants to be long,
    short or out; with the gate closed it gets out unless it already holds
    what it wants.  So a wish counts if the gate was open at some bar since
    the wish began, which windows can tell without stepping through the bars.
    A trade is an unbroken holding in one direction; one left at the last bar
    ends at that bar's close.  Each of its two fills costs ``cost`` ticks.
    """
    by_time = Window.partitionBy("instrument_id").orderBy("bar_time")
    bars = bars.withColumn("bar", F.row_number().over(by_time))
    bars = bars.withColumns(
        {f"_move{n}": F.col("close_ticks") - F.lag("close_ticks", n).over(by_time) for n in sorted({n for n, _ in trials})}
        | {"last_calm": F.max(F.when(F.col("calm"), F.col("bar"))).over(by_time)}
    )

    def wish(lookback: int, threshold: int):
        target = wanted_position(F.col(f"_move{lookback}"), threshold)
        return F.struct(F.lit(lookback).alias("lookback"), F.lit(threshold).alias("threshold"), target.alias("target"))

    rows = bars.select(
        "instrument_id", "bar_time", "bar", "open_ticks", "close_ticks", "last_calm", F.inline(F.array(*[wish(*t) for t in trials]))
    )
    trial = Window.partitionBy(*TRIAL).orderBy("bar_time")
    begins = ~F.col("target").eqNullSafe(F.lag("target").over(trial))
    rows = rows.withColumn("_begins", F.when(begins, F.col("bar")))
    in_time = F.col("last_calm") >= F.max("_begins").over(trial)
    rows = rows.withColumn("position", F.when(in_time, F.col("target")).otherwise(0))
    rows = rows.withColumn("direction", F.lag("position", 1, 0).over(trial))
    rows = rows.withColumns({
        "_fill": F.col("direction") != F.lag("direction", 1, 0).over(trial),
        "_is_last": F.lead("bar").over(trial).isNull(),
    }).where("_fill or _is_last")
    exit_price = F.when(F.col("_fill"), F.col("open_ticks")).otherwise(F.col("close_ticks"))
    rows = rows.withColumn("_exit_price", exit_price).withColumns({
        "exit_time": F.coalesce(F.lead("bar_time").over(trial), F.col("bar_time")),
        "exit_ticks": F.coalesce(F.lead("_exit_price").over(trial), F.col("close_ticks")),
    })
    net = F.col("direction") * (F.col("exit_ticks") - F.col("open_ticks")) - 2 * cost
    return rows.where("_fill and direction != 0").select(
        *TRIAL, F.col("bar_time").alias("entry_time"), "exit_time", "direction", F.col("open_ticks").alias("entry_ticks"), "exit_ticks",
        net.alias("net_ticks"),
    )


def search_report(trades: DataFrame, trials: DataFrame, split: dt.datetime, min_trades: int = 10) -> DataFrame:
    """Results of each of ``trials`` before and after ``split``, with its rank and whether no other trial beats it before ``split``.

    Trades held across ``split`` count on neither side.  Trials with fewer
    than ``min_trades`` trades before it are not ranked.
    """
    early, late = F.col("exit_time") < F.lit(split), F.col("entry_time") >= F.lit(split)
    in_order = Window.partitionBy(*TRIAL).orderBy("exit_time", "entry_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = trades.withColumn("_early", F.when(early, F.col("net_ticks")))
    rows = rows.withColumn("_sum", F.coalesce(F.sum("_early").over(in_order), F.lit(0)))
    rows = rows.withColumn("_fall", F.greatest(F.lit(0), F.max("_sum").over(in_order)) - F.col("_sum"))
    results = rows.groupBy(*TRIAL).agg(
        F.count("_early").alias("is_trades"), F.sum("_early").alias("is_net"), F.max("_fall").alias("is_drawdown"),
        F.count_if(late).alias("oos_trades"), F.sum(F.when(late, F.col("net_ticks"))).alias("oos_net"),
    )
    figures = ["is_trades", "is_net", "is_drawdown", "oos_trades", "oos_net"]
    results = trials.join(results, list(TRIAL), "left").fillna(0, figures).withColumn("feasible", F.col("is_trades") >= min_trades)
    rivals = Window.partitionBy("instrument_id", "feasible")
    better = rivals.orderBy(F.desc("is_net")).rangeBetween(Window.unboundedPreceding, -1)
    beaten = F.coalesce(F.min("is_drawdown").over(better) <= F.col("is_drawdown"), F.lit(False)) | (
        F.min("is_drawdown").over(Window.partitionBy("instrument_id", "feasible", "is_net")) < F.col("is_drawdown")
    )
    rank = F.row_number().over(rivals.orderBy(F.desc("is_net"), "lookback", "threshold"))
    return results.select(
        *TRIAL, *figures, "feasible", F.when(F.col("feasible"), rank).alias("is_rank"), (F.col("feasible") & ~beaten).alias("pareto")
    )


def walk_forward(trades: DataFrame, first_week: dt.date, last_time, train_days: int = 28, embargo_days: int = 1, min_trades: int = 5) -> DataFrame:
    """For each week from ``first_week`` (a Monday) to that of ``last_time``: the trial that did best just before it, and what it earned then.

    Training trades lie within the ``train_days`` before the week and end
    ``embargo_days`` before it; test trades lie within the week.  Ties go to
    the smaller lookback, then threshold.
    """
    week = lambda time: F.date_trunc("week", time)
    days = lambda n: F.make_dt_interval(F.lit(n))
    from_week, to_week = week(F.col("exit_time") + days(embargo_days)) + days(7), week(F.col("entry_time") + days(train_days))
    training = trades.where(from_week <= to_week).select("*", F.explode(F.sequence(from_week, to_week, days(7))).alias("fold"))
    test = trades.where(week(F.col("entry_time")) == week(F.col("exit_time"))).withColumn("fold", week(F.col("entry_time")))
    both = training.withColumn("_train", F.lit(True)).unionByName(test.withColumn("_train", F.lit(False)))
    both = both.where((F.col("fold") >= F.lit(first_week)) & (F.col("fold") <= week(last_time)))
    is_train, net = F.col("_train"), F.col("net_ticks")
    trials = both.groupBy(*TRIAL, "fold").agg(
        F.count_if(is_train).alias("train_trades"), F.sum(F.when(is_train, net)).alias("train_net"),
        F.count_if(~is_train).alias("test_trades"), F.coalesce(F.sum(F.when(~is_train, net)), F.lit(0)).alias("test_net"),
    )
    best = Window.partitionBy("instrument_id", "fold").orderBy(F.desc("train_net"), "lookback", "threshold")
    chosen = trials.where(F.col("train_trades") >= min_trades).withColumn("_place", F.row_number().over(best)).where("_place = 1")
    return chosen.select(
        "instrument_id", F.to_date("fold").alias("fold_start"), "lookback", "threshold", "train_trades", "train_net", "test_trades", "test_net"
    )


def bootstrap_totals(daily: DataFrame, block_days: int = 5, resamples: int = 20_000, seed: int = 1) -> DataFrame:
    """How the total of ``daily`` (instrument_id, date, net) would spread if blocks of days had come in another mix.

    A resample joins blocks of ``block_days`` days in a row, the first day
    following the last, up to the length of the original.  Block starts come
    from a hash of the seed, so equal seeds give equal rows on any cluster.
    """
    days = daily.groupBy("instrument_id").agg(F.array_sort(F.collect_list(F.struct("date", "net"))).alias("_days"))
    days = days.select("instrument_id", F.col("_days.net").alias("net"), F.size("_days").alias("n"))
    add = lambda total, x: total + x
    zero = F.lit(0).cast("bigint")

    def sums(length):
        """Sum of the ``length`` days from each day on."""
        from_day = lambda i: F.aggregate(F.slice(F.concat("net", "net"), i + 1, length), zero, add)
        return F.transform(F.sequence(F.lit(0), F.col("n") - 1), from_day)

    days = days.withColumns({"whole": sums(F.lit(block_days)), "rest": sums(F.col("n") % block_days)})

    def total(resample):
        def block(so_far, k):
            start = F.pmod(F.xxhash64(F.lit(seed), "instrument_id", resample, k), F.col("n")).cast("int")
            return so_far + F.when(k == 0, F.get("rest", start)).otherwise(F.get("whole", start))

        return F.aggregate(F.sequence(F.lit(0), F.floor(F.col("n") / block_days).cast("int")), zero, block)

    totals = days.select(
        "instrument_id", F.col("n").cast("bigint").alias("n_days"), F.aggregate("net", zero, add).alias("total_net"),
        F.explode(F.transform(F.sequence(F.lit(1), F.lit(resamples)), total)).alias("total"),
    )
    return totals.groupBy("instrument_id", "n_days", "total_net").agg(
        *[F.percentile("total", F.lit(q / 100)).alias(f"p{q:02d}") for q in (5, 50, 95)],
        F.avg((F.col("total") < 0).cast("double")).alias("loss_share"),
    )
