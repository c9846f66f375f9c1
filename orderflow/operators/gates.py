"""Daily indicators as gates of the intraday strategy, judged against the same gates shifted in time.

A gate keeps its state for a whole day, and a closed gate lets the strategy only hold on to what it has until its wish changes.  So a day can
do just two things: follow its wishes, or carry the holding of the day before up to a point.  Both are worked out once per day from the
bars, and any number of gates are then replayed over days instead of bars.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.align import known_by_day
from orderflow.operators.strategy import calm_days, wanted_position

DAY_COLUMNS = ["first_wish", "last_wish", "open_gain", "open_entries", "first_counts", "carried_gain", "unbroken"]


def day_outcomes(bars: DataFrame, lookback: int, threshold: int) -> DataFrame:
    """What each day does for the strategy, per instrument_id and date.

    ``bars`` has instrument_id, date, bar_time, open_ticks and close_ticks.  With the gate open the day earns ``open_gain`` before costs and
    enters ``open_entries`` times, not counting its first bar (which enters where ``first_counts`` and the holding differs).  With the gate
    closed, a holding equal to ``first_wish`` earns ``carried_gain``, and outlives the day if ``unbroken``.
    """
    by_time = Window.partitionBy("instrument_id").orderBy("bar_time")
    by_day = Window.partitionBy("instrument_id", "date").orderBy("bar_time")
    # A wish after a bar is held from the next bar's open to that of the bar after, or to the last close.
    held = F.coalesce(F.lead("open_ticks", 2).over(by_time), F.lead("close_ticks", 1).over(by_time)) - F.lead("open_ticks", 1).over(by_time)
    move = F.col("close_ticks") - F.lag("close_ticks", lookback).over(by_time)
    rows = bars.select(
        "instrument_id", "date", "bar_time", wanted_position(move, threshold).alias("wish"), F.coalesce(held, F.lit(0)).alias("gain"),
        F.lead("open_ticks", 1).over(by_time).isNotNull().alias("fills"),
    )
    rows = rows.withColumns({"first": F.first("wish").over(by_day), "before": F.lag("wish").over(by_day)})
    rows = rows.withColumn("broken", F.max(F.col("wish") != F.col("first")).over(by_day))
    enters = (F.col("wish") != F.col("before")) & (F.col("wish") != 0) & F.col("fills")
    found = rows.groupBy("instrument_id", "date").agg(
        F.max("first").alias("first_wish"), F.max_by("wish", "bar_time").alias("last_wish"), F.sum(F.col("wish") * F.col("gain")).alias("open_gain"),
        F.count_if(enters).alias("open_entries"), F.min_by("fills", "bar_time").cast("int").alias("first_counts"),
        F.sum(F.when(F.col("broken"), 0).otherwise(F.col("wish") * F.col("gain"))).alias("carried_gain"), (~F.max("broken")).cast("int").alias("unbroken"),
    )
    return found.select("instrument_id", "date", *DAY_COLUMNS)


def replay_days(days: dict[str, np.ndarray], gates: np.ndarray, cost: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Trades and net ticks of every column of ``gates`` (days x gates, true where open)."""
    holding, trades, gain = (np.zeros(gates.shape[1], np.int64) for _ in range(3))
    for i, is_open in enumerate(gates):
        wish = days["first_wish"][i]
        enters = (holding != wish) & (wish != 0) & (days["first_counts"][i] == 1)
        carried = (holding == wish) & (wish != 0)
        trades += np.where(is_open, enters + days["open_entries"][i], 0)
        gain += np.where(is_open, days["open_gain"][i], np.where(carried, days["carried_gain"][i], 0))
        holding = np.where(is_open, days["last_wish"][i], np.where(carried & (days["unbroken"][i] == 1), holding, 0))
    return trades, gain - 2 * cost * trades


def gate_report(outcomes: DataFrame, series: DataFrame, cost: int = 1) -> DataFrame:
    """Every instrument under every indicator's gates ``low`` (open up to the indicator's recent mean) and ``high`` (open above it).

    Before an indicator's first value both are closed.  ``placebo_share`` tells how many of the gate's shifts in time, by one day up to all
    but one, earn at least as much; it is NULL where there is only one day.  A group is one instrument and indicator: a row per day.
    """
    values = series.groupBy("series_id", "date").agg(F.max("value").alias("value"))
    known = known_by_day(calm_days(values), outcomes.agg(F.max("date")).scalar()).select("series_id", F.col("day").alias("date"), F.col("value").alias("low"))
    names = series.agg(F.collect_set("series_id")).scalar()
    days = outcomes.select("*", F.explode(names).alias("series_id")).join(known, ["series_id", "date"], "left")

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        days, n, found = {c: rows[c].to_numpy() for c in DAY_COLUMNS}, len(rows), []
        shifted = (np.arange(n)[:, None] - np.arange(n)) % n  # column 0 is the gate itself
        for rule, state in (("low", 1.0), ("high", 0.0)):
            is_open = rows["low"].to_numpy() == state
            trades, net = replay_days(days, is_open[shifted], cost)
            share = float((net[1:] >= net[0]).mean()) if n > 1 else None
            found.append((rows["instrument_id"].iloc[0], rows["series_id"].iloc[0], rule, n, int(is_open.sum()), int(trades[0]), int(net[0]), share))
        return pd.DataFrame(found, columns=names_out)

    schema = "instrument_id string, series_id string, rule string, n_days bigint, open_days bigint, n_trades bigint, net_ticks bigint, placebo_share double"
    names_out = [c.split()[0] for c in schema.split(", ")]
    return days.groupBy("instrument_id", "series_id").applyInPandas(judge, schema)
