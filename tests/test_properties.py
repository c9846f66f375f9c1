"""Properties over generated inputs: volume is conserved between tables, sessions nest,
source modes agree, and results do not depend on how the input is partitioned."""

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from orderflow.operators.flow import cvd_1m, footprint_1m
from orderflow.operators.proxy import cvd_proxy_1m, footprint_proxy_1m, with_buy_fraction
from orderflow.operators.sessions import split_sessions, tag_trade_sessions

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])

T0 = dt.datetime(2024, 3, 8, 14, 28)
SYMBOLS = ["ESH4", "ESM4", "ESH4-ESM4"]

TRADE_SCHEMA = ("instrument_id string, session string, date date, ts_event timestamp, symbol string, "
                "price double, size bigint, side smallint")
BAR_SCHEMA = ("instrument_id string, session string, date date, ts_event timestamp, symbol string, "
              "open double, high double, low double, close double, volume bigint")
EVENT_SCHEMA = "instrument_id string, session string, ts_event timestamp, symbol string, price double, size bigint, side string"

trade_rows = st.lists(
    st.tuples(
        st.integers(0, 299),                 # second after T0 (five minutes)
        st.sampled_from(SYMBOLS),
        st.integers(0, 8),                   # price in quarter ticks above 5000
        st.integers(0, 200),                 # size
        st.sampled_from([0, 1, 2]),          # side code
    ),
    min_size=1,
    max_size=40,
)

bar_rows = st.lists(
    st.tuples(
        st.integers(0, 299),
        st.sampled_from(SYMBOLS[:2]),
        st.integers(0, 8),                   # low in quarter ticks
        st.integers(0, 4),                   # range in ticks (0 is a doji)
        st.one_of(st.none(), st.integers(0, 4)),  # close in ticks above low (clipped to the range), or missing
        st.integers(0, 100),                 # volume
    ),
    min_size=1,
    max_size=40,
)


def trades_df(spark, rows):
    data = [("ES", "FULL", T0.date(), T0 + dt.timedelta(seconds=s), sym, 5000 + 0.25 * p, size, side)
            for s, sym, p, size, side in rows]
    return spark.createDataFrame(data, TRADE_SCHEMA)


def bars_df(spark, rows):
    data = []
    for s, sym, lo, rng, c, vol in rows:
        low = 5000 + 0.25 * lo
        high = low + 0.25 * rng
        close = None if c is None else low + 0.25 * min(c, rng)
        data.append(("ES", "FULL", T0.date(), T0 + dt.timedelta(seconds=s), sym, low, high, low, close, vol))
    return spark.createDataFrame(data, BAR_SCHEMA)


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(rows=trade_rows)
def test_footprint_over_prices_gives_the_minute_delta(spark, rows):
    trades = trades_df(spark, rows)
    per_minute = defaultdict(lambda: [[], [], 0])
    for r in footprint_1m(trades).collect():
        acc = per_minute[(r.bar_time, r.symbol)]
        if r.buy_volume is not None:
            acc[0].append(r.buy_volume)
        if r.sell_volume is not None:
            acc[1].append(r.sell_volume)
        acc[2] += r.trade_count
    cvd = {(r.bar_time, r.symbol): r for r in cvd_1m(trades).collect()}
    assert set(cvd) == set(per_minute)
    for key, (buys, sells, count) in per_minute.items():
        row = cvd[key]
        assert row.buy_volume == (sum(buys) if buys else None)
        assert row.sell_volume == (sum(sells) if sells else None)
        assert row.trade_count == count
        expected_delta = None if row.buy_volume is None or row.sell_volume is None else row.buy_volume - row.sell_volume
        assert row.delta == expected_delta


@SETTINGS
@given(rows=trade_rows, parts=st.integers(1, 7))
def test_minute_tables_do_not_depend_on_partitioning(spark, rows, parts):
    trades = trades_df(spark, rows)
    spread = trades.repartition(parts)
    assert rows_of(cvd_1m(trades)) == rows_of(cvd_1m(spread))
    assert rows_of(footprint_1m(trades)) == rows_of(footprint_1m(spread))


@SETTINGS
@given(rows=bar_rows)
def test_proxy_split_conserves_bar_volume(spark, rows):
    bars = bars_df(spark, rows)
    for r in with_buy_fraction(bars).collect():
        assert r.volume > 0
        if r.close is None:
            assert r.buy is None and r.sell is None
        else:
            assert r.buy + r.sell == r.volume
            assert 0 <= r.buy <= r.volume


@SETTINGS
@given(rows=bar_rows)
def test_proxy_footprint_over_prices_gives_the_proxy_delta(spark, rows):
    bars = bars_df(spark, rows)
    per_minute = defaultdict(lambda: [0, 0])
    for r in footprint_proxy_1m(bars).collect():
        per_minute[(r.bar_time, r.symbol)][0] += r.buy_volume or 0
        per_minute[(r.bar_time, r.symbol)][1] += r.sell_volume or 0
    cvd = {(r.bar_time, r.symbol): r for r in cvd_proxy_1m(bars).collect()}
    assert set(cvd) == set(per_minute)
    for key, (buy, sell) in per_minute.items():
        assert (cvd[key].buy_volume or 0) == buy
        assert (cvd[key].sell_volume or 0) == sell


@SETTINGS
@given(offsets=st.lists(st.integers(0, 7 * 24 * 3600 - 1), min_size=1, max_size=40))
def test_regular_hours_are_a_subset_of_the_full_session(spark, offsets):
    start = dt.datetime(2024, 3, 4)  # a Monday; the week crosses the New York clock change of 03-10
    data = [(i, start + dt.timedelta(seconds=o)) for i, o in enumerate(offsets)]
    df = spark.createDataFrame(data, "seq long, ts_event timestamp")
    out = split_sessions(tag_trade_sessions(df))
    full = Counter(r.seq for r in out.where("session = 'FULL'").collect())
    rth = Counter(r.seq for r in out.where("session = 'RTH'").collect())
    assert full == Counter(range(len(offsets)))
    assert not (rth - full)
