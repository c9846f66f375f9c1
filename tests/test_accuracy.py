"""Agreement of estimated and measured delta, worked out by hand."""

import pytest

from orderflow.operators.accuracy import delta_accuracy
from tests.small_tables import ts


def test_delta_accuracy(spark):
    minute = lambda m: ts(f"2024-01-02 15:0{m}:00")
    real = [("ES", 0, 5, None), ("ES", 1, 1, 3), ("ES", 2, 2, 2), ("ES", 3, 9, 1), ("NQ", 0, 4, 1), ("CL", 0, 1, 1)]
    proxy = [("ES", 0, 3), ("ES", 1, 2), ("ES", 2, 0), ("ES", 3, None), ("NQ", 0, 3)]
    real = spark.createDataFrame([(i, "FULL", minute(m), i, b, s) for i, m, b, s in real],
                                 "instrument_id string, session string, bar_time timestamp, symbol string, buy_volume bigint, sell_volume bigint")
    proxy = spark.createDataFrame([(i, "FULL", minute(m), i, d) for i, m, d in proxy],
                                  "instrument_id string, session string, bar_time timestamp, symbol string, delta bigint")
    got = {r.instrument_id: r for r in delta_accuracy(real, proxy).collect()}
    assert set(got) == {"ES", "NQ"}
    es = got["ES"]  # deltas 5, -2, 0 against 3, 2, 0
    assert (es.n_real, es.n_matched, es.same_sign, es.mean_abs_error) == (4, 3, pytest.approx(2 / 3), 2.0)
    assert es.correlation == pytest.approx(0.5447047794)
    assert tuple(got["NQ"])[2:] == (1, 1, 1.0, 0.0, None)
