"""The strategy replay against a plain walk through the bars, and its reports against hand-worked figures."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from orderflow.operators.strategy import bootstrap_totals, calm_days, momentum_trades, search_report, walk_forward

START = dt.datetime(2024, 1, 2, 14, 30)
TRADES = (
    "instrument_id string, lookback int, threshold int, entry_time timestamp, exit_time timestamp, direction int, entry_ticks bigint, "
    "exit_ticks bigint, net_ticks bigint"
)


def walk(bars, lookback, threshold, cost=1):
    """Trades by stepping through (time, open, close, calm), one bar at a time."""
    trades, position, holding = [], 0, None
    for i, (time, opened, _, _) in enumerate(bars):
        if i and position != (holding[1] if holding else 0):
            if holding:
                trades.append((*holding, time, opened))
            holding = (time, position, opened) if position else None
        move = bars[i][2] - bars[i - lookback][2] if i >= lookback else 0
        target = 1 if move >= threshold else -1 if move <= -threshold else 0
        position = target if bars[i][3] or target == position else 0
    if holding:
        trades.append((*holding, bars[-1][0], bars[-1][2]))
    return [(t0, t1, d, p0, p1, d * (p1 - p0) - 2 * cost) for t0, d, p0, t1, p1 in trades]


def test_replay_equals_walking_through_the_bars(spark):
    pick, rows, trials = random.Random(7), [], [(1, 1), (3, 2), (5, 40)]
    series = {}
    for name, length in (("ES", 400), ("NQ", 3), ("CL", 1)):
        price, calm, series[name] = 100, True, []
        for i in range(length):
            price, calm = price + pick.choice((-2, -1, 0, 1, 2)), calm if pick.random() < 0.8 else not calm
            series[name].append((START + dt.timedelta(minutes=i), price, price + pick.choice((-1, 0, 1)), calm))
        rows += [(name, *bar) for bar in series[name]]
    bars = spark.createDataFrame(rows, "instrument_id string, bar_time timestamp, open_ticks bigint, close_ticks bigint, calm boolean")
    got = sorted(tuple(r) for r in momentum_trades(bars, trials).collect())
    expected = sorted((name, *trial, *trade) for name, bars in series.items() for trial in trials for trade in walk(bars, *trial))
    assert len(expected) > 50 and got == expected


def test_calm_days(spark):
    values = [10.0, 20.0, 15.0, 5.0, 30.0]
    series = spark.createDataFrame([("vix", dt.date(2024, 1, 1 + i), v) for i, v in enumerate(values)], "series_id string, date date, value double")
    # Means of the latest two values: 10, 15, 17.5, 10, 17.5.
    assert [r.value for r in calm_days(series, 2).orderBy("date").collect()] == [1.0, 0.0, 1.0, 1.0, 0.0]


def trade(lookback, entry, exit, net):
    return ("ES", lookback, 2, dt.datetime(2024, *entry), dt.datetime(2024, *exit), 1, 0, net + 2, net)


def test_search_report(spark):
    trades = [
        trade(5, (2, 1), (2, 2), -3), trade(5, (2, 2), (2, 3), 10), trade(5, (2, 3), (2, 4), -4), trade(5, (2, 29), (3, 2), 99),
        trade(5, (3, 4), (3, 5), 7), trade(10, (2, 1), (2, 2), 3), trade(10, (2, 2), (2, 3), 0), trade(10, (2, 3), (2, 4), 0),
        trade(20, (2, 1), (2, 2), -1), trade(20, (2, 2), (2, 3), 4), trade(20, (2, 3), (2, 4), 0), trade(40, (2, 1), (2, 2), 50),
    ]
    trials = spark.createDataFrame([("ES", n, 2) for n in (5, 10, 20, 40, 80)], "instrument_id string, lookback int, threshold int")
    report = search_report(spark.createDataFrame(trades, TRADES), trials, dt.datetime(2024, 3, 1), min_trades=3)
    assert [tuple(r)[1:] for r in report.orderBy("lookback").collect()] == [
        (5, 2, 3, 3, 4, 1, 7, True, 1, False),
        (10, 2, 3, 3, 0, 0, 0, True, 2, True),
        (20, 2, 3, 3, 1, 0, 0, True, 3, False),
        (40, 2, 1, 50, 0, 0, 0, False, None, False),
        (80, 2, 0, 0, 0, 0, 0, False, None, False),
    ]


def test_walk_forward_uses_only_the_past(spark):
    """Weeks begin on 01-29, 02-05 and 02-12.  A trade that ends on the Sunday before a week is too late for its training."""
    trades = [
        trade(5, (1, 9), (1, 10), 5), trade(5, (1, 30), (1, 31), 2), trade(10, (1, 9), (1, 10), 4), trade(10, (2, 3), (2, 4, 12), 90),
        trade(10, (2, 6), (2, 7), -6), trade(20, (2, 3), (2, 6), 500),
    ]
    last = dt.datetime(2024, 2, 9)
    rows = walk_forward(spark.createDataFrame(trades, TRADES), dt.date(2024, 1, 29), F.lit(last), min_trades=1).orderBy("fold_start").collect()
    assert [(r.fold_start.isoformat(), r.lookback, r.train_trades, r.train_net, r.test_trades, r.test_net) for r in rows] == [
        ("2024-01-29", 5, 1, 5, 1, 2),
        ("2024-02-05", 5, 2, 7, 0, 0),
    ]


def test_bootstrap_follows_the_exact_distribution(spark):
    """Three days in blocks of two: a pair of neighbours plus one single day, nine equally likely totals."""
    net = [-10, 1, 4]
    daily = spark.createDataFrame([("ES", dt.date(2024, 1, 2 + i), x) for i, x in enumerate(net)], "instrument_id string, date date, net bigint")
    row, again = bootstrap_totals(daily, 2).first(), bootstrap_totals(daily.repartition(3), 2).first()
    totals = [net[i] + net[(i + 1) % 3] + single for i in range(3) for single in net]
    assert row == again and (row.n_days, row.total_net) == (3, -5)
    assert row.loss_share == pytest.approx(sum(t < 0 for t in totals) / 9, abs=0.02)
    for level, x in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
        assert sum(t < x for t in totals) / 9 <= level + 0.02 and sum(t <= x for t in totals) / 9 >= level - 0.02
