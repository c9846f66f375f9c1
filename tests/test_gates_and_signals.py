"""Gates replayed by day against a walk through every bar, and the luck of the best trial against all equally likely resamples."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.operators.daily_signals import TRIAL, luck_of_the_best, selection_luck, signal_results, trial_figures
from orderflow.operators.gates import day_outcomes, gate_report
from orderflow.operators.strategy import calm_days
from tests.test_strategy import walk

DAY = dt.date(2024, 1, 1)
SERIES = "series_id string, date date, value double"


def after(days):
    return DAY + dt.timedelta(days=days)


def random_bars(pick, days, bars_a_day):
    """(date number, time, open, close) of bars whose price wanders."""
    price, bars = 100, []
    for day in range(days):
        for minute in range(pick.randint(1, bars_a_day)):
            price += pick.choice((-2, -1, 0, 1, 2))
            bars.append((day, dt.datetime(2024, 1, 1, 15) + dt.timedelta(days=day, minutes=minute), price, price + pick.choice((-1, 0, 1))))
    return bars


@pytest.mark.parametrize("lookback, threshold", [(1, 1), (3, 2)])
def test_gates_by_day_equal_a_walk_through_the_bars(spark, lookback, threshold):
    pick = random.Random(lookback)
    bars = {name: random_bars(pick, days, size) for name, days, size in (("ES", 9, 12), ("NQ", 6, 2), ("CL", 1, 5), ("GC", 2, 1))}
    levels = {"up": [float(i) for i in range(-1, 9)], "wild": [pick.random() for _ in range(10)], "late": [None] * 5 + [3.0, 1.0, 2.0, 1.0, 4.0], "flat": [0.1] * 10}
    values = [(s, after(i - 1), v) for s, vs in levels.items() for i, v in enumerate(vs) if v is not None]
    rows = [(name, after(d), t, o, c) for name, found in bars.items() for d, t, o, c in found]
    frame = spark.createDataFrame(rows, "instrument_id string, date date, bar_time timestamp, open_ticks bigint, close_ticks bigint")
    report = gate_report(day_outcomes(frame, lookback, threshold), spark.createDataFrame(values, SERIES)).collect()
    assert len(report) == len(bars) * len(levels) * 2
    traded = 0
    for r in report:
        found, level = bars[r.instrument_id], levels[r.series_id]
        days = sorted({b[0] for b in found})
        gate = []
        for day in days:  # level i is dated i - 1 days after the first, so it is known from day i on
            known = [v for v in level[: day + 1] if v is not None]
            low = known and known[-1] <= sum(known) / len(known) + 1e-9
            gate.append(bool(known) and bool(low) == (r.rule == "low"))

        def replay(states):
            is_open = dict(zip(days, states, strict=True))
            trades = walk([(t, o, c, is_open[d]) for d, t, o, c in found], lookback, threshold)
            return len(trades), sum(t[-1] for t in trades)

        placebos = [replay(gate[k:] + gate[:k])[1] for k in range(1, len(days))]
        n_trades, net = replay(gate)
        share = sum(p >= net for p in placebos) / len(placebos) if placebos else None
        assert (r.n_days, r.open_days, r.n_trades, r.net_ticks, r.placebo_share) == (len(days), sum(gate), n_trades, net, share), r
        traded += n_trades
    assert traded > 50


def test_a_series_that_stands_still_is_calm_at_any_scale(spark):
    rows = [(f"times {k}", after(i), 0.1 * k) for k in (1, 3, 7, 1000) for i in range(70)]
    assert calm_days(spark.createDataFrame(rows, SERIES)).where("value = 0").count() == 0


def test_luck_of_the_best_follows_the_exact_distribution():
    """Three days in blocks of two: a pair of neighbours, then a single day, the same for both trials."""
    results = np.array([[0.03, -0.01], [-0.02, 0.02], [0.01, 0.02]])
    less = results - results.mean(axis=0)
    best = [(less[i] + less[(i + 1) % 3] + less[j]).max() / 3 for i in range(3) for j in range(3)]
    exact = [np.mean([b >= m - 1e-12 for b in best]) for m in results.mean(axis=0)]
    assert luck_of_the_best(results, 2, 20_000, np.random.default_rng(1)) == pytest.approx(exact, abs=0.02)
    # Whole rounds return every day once, so nothing but the mean is left.
    assert luck_of_the_best(np.array([[0.1, -0.1, 0.0]]), 20, 100, np.random.default_rng(1)).tolist() == [0, 1, 1]


def test_daily_signals_by_hand(spark):
    """The value of a close's own date is not used; the first position comes on the 4th, from the values of the 2nd and 3rd."""
    prices = [(1, 100.0), (2, None), (3, 110.0), (4, 100.0), (5, 0.0), (6, 125.0), (7, 100.0)]
    prices = spark.createDataFrame([("ES", after(d), p, 1.0) for d, p in prices], "instrument_id string, date date, close double, tick_size double")
    series = spark.createDataFrame([("vix", after(2), 1.0), ("vix", after(3), 2.0), ("vix", after(3), 0.0), ("vix", after(5), 1.0), ("new", after(7), 1.0)], SERIES)
    results = signal_results(prices, series, (2,)).cache()
    found = {(r.series_id, r.date): r.result for r in results.collect()}
    assert len(found) == 8 and all(found["new", after(d)] == 0 for d in (1, 3, 4, 6))
    # Long from 100 to 125 for a tick of 1; then short from 125 to 100, two ticks for turning.
    assert [found["vix", after(d)] for d in (1, 3, 4, 6)] == pytest.approx([0, 0, 0.25 - 0.01, 0.2 - 2 / 125])
    row = trial_figures(results).join(selection_luck(results), list(TRIAL)).where(F.col("series_id") == "vix").first()
    assert (row.n_days, row.max_drawdown, row.luck_p) == (4, 0, 0) and row.total_return == pytest.approx(0.424)
