"""Hand-worked cases: expected values worked out by hand from the table definitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from orderflow.operators.canonical import canonical_bars, canonical_trades
from orderflow.operators.flow import cvd_1m, footprint_1m
from orderflow.operators.bars import bars_1m
from orderflow.operators.proxy import cvd_proxy_1m, footprint_proxy_1m, proxy_events
from orderflow.plans.big import find_big_trades
from orderflow.plans.inputs import Inputs
from tests.small_tables import (
    BARS_SCHEMA, FILES_SCHEMA, REFS_SCHEMA, TAPE_SCHEMA, bar_file, es_refs, trade_file, ts, write_tables,
)

# Trades of 2024-01-02 and 01-03; the last print is in the evening session and so in the 01-04 file.
TRADES = [
    (1, "2024-01-02 14:29:59.900", "ESH4", 4800.00, 5, "A", "20240102"),
    (2, "2024-01-02 14:30:00", "ESH4", 4800.00, 60, "A", "20240102"),
    (3, "2024-01-02 14:30:10", "ESH4", 4800.00, 20, "B", "20240102"),
    (4, "2024-01-02 14:30:20", "ESH4", 4800.25, 50, "B", "20240102"),
    (5, "2024-01-02 14:30:30", "ESH4", 4800.25, 70, "N", "20240102"),
    (6, "2024-01-02 14:30:40", "ESH4-ESM4", -50.00, 500, "A", "20240102"),
    (7, "2024-01-02 21:00:00", "ESH4", 4801.00, 1, "B", "20240102"),
    (8, "2024-01-03 02:00:00", "ESH4", 4802.00, 100, "B", "20240103"),
    (9, "2024-01-03 23:59:59.500", "ESH4", 4803.00, 200, "A", "20240104"),
]

# One minute of one-second bars: (second, open, high, low, close, volume).
BARS = [
    (0, 100.00, 101.00, 100.00, 100.75, 10),
    (1, 100.75, 101.00, 100.00, 100.25, 10),
    (2, 100.50, 100.50, 100.50, 100.50, 5),
    (3, 100.50, 101.00, 100.00, 100.50, 4),
    (4, 99.50, 102.00, 99.50, 102.00, 6),
    (5, 102.00, 102.00, 102.00, 102.00, 0),
]


@pytest.fixture(scope="module")
def tables(spark):
    tape = [
        (seq, ts(t), ts(t), sym, px, size, side, 0, trade_file(day)) for seq, t, sym, px, size, side, day in TRADES
    ]
    bars = [
        (dt.datetime(2024, 1, 2, 14, 30, s), "ESH4", o, h, lo, c, v, bar_file("20240102"))
        for s, o, h, lo, c, v in BARS
    ]
    stamp = ts("2024-01-05 00:00:00")
    files = [(trade_file(d), "trades", 100, stamp) for d in ("20240102", "20240103", "20240104")]
    files.append((bar_file("20240102"), "ohlcv-1s", 100, stamp))
    return write_tables(
        spark,
        {
            "tape_trades": (tape, TAPE_SCHEMA),
            "second_bars": (bars, BARS_SCHEMA),
            "raw_files": (files, FILES_SCHEMA),
            "instrument_refs": (es_refs(), REFS_SCHEMA),
        },
    )


@pytest.fixture(scope="module")
def inputs(spark, tables):
    return Inputs(spark, tables)


def trades_of(inp):
    return canonical_trades(inp.tape, inp.catalog, inp.refs)


def test_rth_rows(inputs):
    rth = trades_of(inputs).where(F.col("session") == "RTH")
    assert sorted(r.sequence for r in rth.collect()) == [2, 3, 4, 5, 6]


def test_footprint_rth(inputs):
    rows = footprint_1m(trades_of(inputs)).where(F.col("session") == "RTH").orderBy("price").collect()
    assert [(r.price, r.buy_volume, r.sell_volume, r.trade_count) for r in rows] == [
        (4800.00, 60, 20, 2),
        (4800.25, None, 50, 1),
    ]


def test_cvd_rth_and_one_sided_minute(inputs):
    cvd = cvd_1m(trades_of(inputs))
    (rth,) = cvd.where(F.col("session") == "RTH").collect()
    assert (rth.buy_volume, rth.sell_volume, rth.delta, rth.trade_count) == (60, 70, -10, 3)
    (early,) = cvd.where((F.col("session") == "FULL") & (F.col("bar_time") == ts("2024-01-02 14:29:00"))).collect()
    assert (early.buy_volume, early.sell_volume, early.delta, early.trade_count) == (5, None, None, 1)


def events(inp, session, start, end, real, mode="real_only", proxy=None):
    df = find_big_trades(inp, "ES", session, start, end, real=real, proxy=proxy, source_mode=mode)
    return [(r.ts_event, r.size, r.side) for r in df.collect()]


def bars_of(inp):
    return canonical_bars(inp.second_bars, inp.catalog, inp.refs)


def test_minute_bar(inputs):
    (bar,) = bars_1m(bars_of(inputs)).where(F.col("session") == "RTH").collect()
    assert (bar.open, bar.high, bar.low, bar.close, bar.volume, bar.tick_count) == (100, 102, 99.5, 102, 35, 6)


def test_proxy_footprint(inputs):
    rows = footprint_proxy_1m(bars_of(inputs)).where(F.col("session") == "RTH").orderBy("price").collect()
    assert [(r.price, r.buy_volume, r.sell_volume, r.trade_count) for r in rows] == [
        (99.5, 0, 0, 1), (100.0, 0, 11, 3), (100.5, 3, 2, 1), (101.0, 13, 0, 3), (102.0, 6, 0, 1),
    ]


def test_proxy_cvd(inputs):
    (row,) = cvd_proxy_1m(bars_of(inputs)).where(F.col("session") == "RTH").collect()
    assert (row.buy_volume, row.sell_volume, row.delta, row.trade_count) == (22, 13, 9, 5)


def test_proxy_events_sizes(inputs):
    rows = proxy_events(bars_of(inputs)).where(F.col("session") == "RTH").orderBy("ts_event").collect()
    assert [(r.side, r.size, r.price) for r in rows] == [("B", 8, 101.0), ("S", 8, 100.0), ("B", 6, 102.0)]


def test_empty_result_keeps_columns(inputs):
    df = find_big_trades(inputs, "ES", "RTH", "2024-03-01", "2024-03-02")
    assert df.columns == ["ts_event", "symbol", "price", "size", "side"] and df.count() == 0


def test_seconds_delivered_twice_tie_by_price(spark):
    """Small ticks, negative spread prices, nulls and huge values: the smaller open of the first second and the larger close of the last count."""
    day = ("FULL", dt.date(2024, 1, 2))
    rows = [("6J", *day, ts(f"2024-01-02 15:00:{s:02d}"), "6JH4", o, 0.0, 0.0, c, 1) for s, o, c in
            ((0, None, 0.5), (7, 0.0065440, 0.1), (7, 0.0065435, 0.2), (9, 0.001, 0.0065435), (59, 0.0, 0.0065440), (59, 0.0, 0.0065435))]
    rows += [("ES", *day, ts("2024-01-02 15:00:00"), "ESH4-ESM4", price, 0.0, 0.0, price, 1) for price in (-50.25, -50.5, -3.0)]
    rows += [("ZZ", *day, ts(f"2024-01-02 15:00:0{s}"), "ZZH4", price, 0.0, 0.0, price, 1) for s, price in ((1, 1e300), (2, -1e300), (3, None))]
    schema = "instrument_id string, session string, date date, ts_event timestamp, symbol string, open double, high double, low double, close double, volume long"
    found = {r.symbol: (r.open, r.close) for r in bars_1m(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"6JH4": (0.0065435, 0.0065440), "ESH4-ESM4": (-50.5, -3.0), "ZZH4": (1e300, -1e300)}
