"""Daily values at intraday bars, continuous contracts and indicator lags, on hand-worked rows."""

import datetime as dt
import math

from orderflow.operators.align import asof_daily
from orderflow.operators.continuous import continuous_bars
from orderflow.operators.lags import lag_scan
from orderflow.plans import charts
from tests.small_tables import ts
from tests.test_plans import plan_text, scans_of

SERIES = "series_id string, date date, value double"


def day(n):
    return dt.date(2024, 1, n)


def test_no_daily_value_is_seen_before_its_time(spark):
    """Friday the 5th's value is known from Saturday 00:00 in New York (05:00 UTC) until Monday's is, on Tuesday."""
    series = spark.createDataFrame([("SPX", day(4), 40.0), ("SPX", day(5), 50.0), ("SPX", day(5), 49.0), ("SPX", day(8), 80.0)], SERIES)
    expected = {
        "2024-01-05 04:59:00": (None, None),
        "2024-01-05 05:00:00": (day(4), 40.0),
        "2024-01-06 04:59:59": (day(4), 40.0),
        "2024-01-06 05:00:00": (day(5), 50.0),
        "2024-01-09 04:59:00": (day(5), 50.0),
        "2024-01-09 05:00:00": (day(8), 80.0),
        "2024-03-20 15:00:00": (day(8), 80.0),
    }
    bars = spark.createDataFrame([(ts(t),) for t in expected], "bar_time timestamp")
    found = asof_daily(bars, series).collect()
    assert {str(r.bar_time): (r.daily_date, r.daily_value) for r in found} == expected
    assert [r.daily_value for r in asof_daily(bars, series.limit(0)).collect()] == [None] * len(expected)


def test_daily_context_scans_the_bars_once(spark, sf001):
    assert len(scans_of(plan_text(charts.asof_daily_bars(spark, sf001)), "second_bars")) == 1


def test_continuous_bars(spark):
    """H leads on the 2nd, M from the 3rd on, so M is the front from the 4th: its last earlier close is 8 ticks above H's."""
    rows = [
        ("RTH", 2, "H", 100.0, 9), ("RTH", 2, "M", 102.0, 1), ("FULL", 2, "H", 100.0, 9), ("FULL", 2, "M", 102.0, 1),
        ("RTH", 3, "H", 101.0, 5), ("RTH", 3, "M", 103.5, 6), ("RTH", 3, "H-M", 2.0, 99), ("FULL", 3, "H", 101.0, 5), ("FULL", 3, "M", 103.0, 6),
        ("FULL", 4, "H", 50.0, 5), ("FULL", 4, "M", None, 7), ("RTH", 5, "M", 104.0, 1),
    ]
    bars = spark.createDataFrame(
        [("ES", s, day(d), ts(f"2024-01-0{d} 15:00:00"), c, p, p, p, p, v) for s, d, c, p, v in rows],
        "instrument_id string, session string, date date, bar_time timestamp, symbol string, open double, high double, low double, "
        "close double, volume bigint",
    )
    refs = spark.createDataFrame([("ES", 0.25)], "instrument_id string, tick_size double")
    found = continuous_bars(bars, refs).orderBy("date", "session").collect()
    assert [(r.session, r.date.day, r.symbol, r.close, r.volume, r.adjustment_ticks) for r in found] == [
        ("FULL", 3, "H", 103.0, 5, 8), ("RTH", 3, "H", 103.0, 5, 8), ("FULL", 4, "M", None, 7, 0), ("RTH", 5, "M", 104.0, 1, 0),
    ]


def test_lag_scan_finds_the_lag(spark):
    """Returns repeat the indicator's changes two trading days later; a second indicator never changes."""
    changes = [0.01, -0.02, 0.03, 0.01, -0.01, 0.02, -0.03, 0.02]
    closes, levels = [100.0, 100.0, 100.0], [1.0]
    for change in changes:
        levels.append(levels[-1] + change)
        closes.append(closes[-1] * (1 + change))
    prices = spark.createDataFrame([("ES", day(1 + 2 * i), c) for i, c in enumerate(closes)], "instrument_id string, date date, close double")
    rows = [("vix", day(1 + 2 * i), v) for i, v in enumerate(levels)] + [("flat", day(1 + 2 * i), 5.0) for i in range(6)] + [("once", day(1), 1.0)]
    found = {(r.series_id, r.lag): r for r in lag_scan(prices, spark.createDataFrame(rows, SERIES), max_lag=3).collect()}
    assert len(found) == 3 * 7
    best = found["vix", 2]
    assert best.n_pairs == 8 and math.isclose(best.correlation, 1) and best.known_in_time
    assert abs(found["vix", 0].correlation) < 0.9 and not found["vix", 0].known_in_time
    assert (found["flat", 1].n_pairs, found["flat", 1].correlation, found["once", 1].n_pairs) == (5, None, 0)
