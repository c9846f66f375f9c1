"""Bubble overlay of large prints: hand-worked windows, sides, repeats and zero sizes."""

import pytest

from orderflow.operators.resample import BUBBLE_COLUMNS, big_trade_bubbles
from tests.small_tables import ts

EVENTS_SCHEMA = "instrument_id string, session string, ts_event timestamp, symbol string, price double, size bigint, side string"

EVENTS = [
    ("ES", "FULL", "2024-01-02 14:30:00", "ESH4", 4800.00, 60, "B"),
    ("ES", "FULL", "2024-01-02 14:34:59.999", "ESH4", 4801.00, 40, "B"),
    ("ES", "FULL", "2024-01-02 14:35:00", "ESH4", 4801.00, 50, "B"),
    ("ES", "FULL", "2024-01-02 14:31:00", "ESH4", 4799.00, 70, "S"),
    # An exact repeat: delivered twice, counted twice.
    ("ES", "FULL", "2024-01-02 14:31:00", "ESH4", 4799.00, 70, "S"),
    ("ES", "RTH", "2024-01-02 14:31:00", "ESH4", 4799.00, 70, "S"),
    # Prints of size 0: counted, but no size-weighted price.
    ("ES", "FULL", "2024-01-02 14:32:00", "ESH4", 4800.00, 0, "N"),
    ("ES", "FULL", "2024-01-02 14:33:00", "ESH4", 4800.50, 0, "N"),
    ("NQ", "FULL", "2024-01-02 14:33:00", "NQH4", 17000.00, 30, "B"),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [(i, s, ts(t), sym, px, size, side) for i, s, t, sym, px, size, side in EVENTS]
    return spark.createDataFrame(rows, EVENTS_SCHEMA)


def _by_key(df):
    return {(r.instrument_id, r.session, r.bar_time.isoformat(sep=" "), r.symbol, r.side): r for r in df.collect()}


def test_five_minute_bubbles(events):
    out = big_trade_bubbles(events, 5)
    assert tuple(out.columns) == BUBBLE_COLUMNS
    got = _by_key(out)
    assert len(got) == 6

    b = got[("ES", "FULL", "2024-01-02 14:30:00", "ESH4", "B")]
    assert (b.n_prints, b.total_size, b.max_size) == (2, 100, 60)
    assert b.avg_price == pytest.approx((4800.00 * 60 + 4801.00 * 40) / 100)
    assert b.first_ts == ts("2024-01-02 14:30:00") and b.last_ts == ts("2024-01-02 14:34:59.999")

    late = got[("ES", "FULL", "2024-01-02 14:35:00", "ESH4", "B")]
    assert (late.n_prints, late.total_size, late.avg_price) == (1, 50, 4801.00)

    s = got[("ES", "FULL", "2024-01-02 14:30:00", "ESH4", "S")]
    assert (s.n_prints, s.total_size, s.avg_price, s.max_size) == (2, 140, 4799.00, 70)

    rth = got[("ES", "RTH", "2024-01-02 14:30:00", "ESH4", "S")]
    assert (rth.n_prints, rth.total_size) == (1, 70)

    n = got[("ES", "FULL", "2024-01-02 14:30:00", "ESH4", "N")]
    assert (n.n_prints, n.total_size, n.max_size) == (2, 0, 0)
    assert n.avg_price is None

    nq = got[("NQ", "FULL", "2024-01-02 14:30:00", "NQH4", "B")]
    assert (nq.n_prints, nq.total_size, nq.avg_price) == (1, 30, 17000.00)


def test_offset_moves_the_window_edges(events):
    got = _by_key(big_trade_bubbles(events, 5, offset_minutes=1))
    # Windows start at :26 and :31, so 14:30:00 falls in the first and 14:34:59.999 in the second.
    early = got[("ES", "FULL", "2024-01-02 14:26:00", "ESH4", "B")]
    later = got[("ES", "FULL", "2024-01-02 14:31:00", "ESH4", "B")]
    assert (early.n_prints, early.total_size) == (1, 60)
    assert (later.n_prints, later.total_size) == (2, 90)


def test_bubble_sizes_add_up_to_the_events(events):
    out = big_trade_bubbles(events, 15)
    total = sum(r.total_size for r in out.collect())
    assert total == sum(e[5] for e in EVENTS)
    assert sum(r.n_prints for r in out.collect()) == len(EVENTS)


def test_interval_must_be_positive(events):
    with pytest.raises(ValueError):
        big_trade_bubbles(events, 0)
