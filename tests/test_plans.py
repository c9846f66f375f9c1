"""Physical plans: filters reach the Parquet scans, columns are pruned, sources are scanned once,
and no Python runs in the operators (only the decoder hook may use it)."""

import contextlib
import datetime as dt
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from orderflow.operators.bars import bars_1m
from orderflow.operators.canonical import canonical_bars, canonical_trades
from orderflow.operators.flow import cvd_1m
from orderflow.operators.proxy import footprint_proxy_1m
from orderflow.plans import big, charts, trades
from orderflow.plans.inputs import Inputs
from orderflow.plans.jobs import build_partitions
from orderflow.session import fresh_dir
from orderflow.sources.store import TableSpec

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans_of(text: str, table: str) -> list[str]:
    """The detail blocks of the Parquet scans reading ``<table>.parquet``."""
    blocks = re.split(r"\n(?=\(\d+\) )", text)
    return [b for b in blocks if b.startswith("(") and "Scan parquet" in b.split("\n", 1)[0]
            and f"{table}.parquet" in b]


@pytest.fixture(scope="module")
def inp(spark, sf001):
    return Inputs(spark, sf001)


def test_session_split_scans_the_tape_once(inp):
    text = plan_text(cvd_1m(canonical_trades(inp.tape, inp.catalog, inp.refs)))
    assert len(scans_of(text, "tape_trades")) == 1


def test_minute_delta_reads_only_the_columns_it_needs(inp):
    text = plan_text(cvd_1m(canonical_trades(inp.tape, inp.catalog, inp.refs)))
    (scan,) = scans_of(text, "tape_trades")
    schema = re.search(r"ReadSchema: (.*)", scan).group(1)
    for needed in ("ts_event", "symbol", "price", "size", "side", "source_file"):
        assert needed in schema
    # flags, ts_recv and sequence do not enter the minute delta.
    for unused in ("flags", "ts_recv", "sequence"):
        assert unused not in schema


def test_file_dates_are_not_parsed_per_delivered_row(inp):
    # The file list is joined by name; its date parsing must stay on the list, not run on every row.
    for df in (canonical_trades(inp.tape, inp.catalog, inp.refs),
               canonical_bars(inp.second_bars, inp.catalog, inp.refs)):
        text = plan_text(df)
        blocks = re.split(r"\n(?=\(\d+\) )", text)
        row_filters = [b for b in blocks if b.startswith("(") and " Filter" in b.split("\n", 1)[0]
                       and ("source_file" in b and "file_path" not in b)]
        assert row_filters
        assert not any("regexp_extract" in b for b in row_filters)


def test_minute_bars_are_aggregated_by_hash(inp):
    text = plan_text(bars_1m(canonical_bars(inp.second_bars, inp.catalog, inp.refs)))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_first_build_of_a_table_scans_its_source_once(inp):
    calls = inp.spark.sparkContext.accumulator(0)

    def counted(batches):
        calls.add(1)
        yield from batches

    rows = inp.spark.createDataFrame([("ES", "FULL", dt.date(2024, 1, 2), 1)], "instrument_id string, session string, date date, bar_time int").coalesce(1)
    spec = TableSpec("built", "rows", ())
    source = rows.withColumn("bar_time", F.timestamp_seconds("bar_time")).mapInArrow(counted, "instrument_id string, session string, date date, bar_time timestamp")
    assert build_partitions(inp.spark, source, lambda df: df, fresh_dir(inp.spark, "one-scan"), "built", spec, ["bar_time"]).count() == 1
    assert calls.value == 1


def test_proxy_legs_scan_the_bars_once(inp):
    text = plan_text(footprint_proxy_1m(canonical_bars(inp.second_bars, inp.catalog, inp.refs)))
    assert len(scans_of(text, "second_bars")) == 1


def test_big_trade_scans_push_the_root_and_time_range(spark, sf001):
    text = plan_text(big.big_real_fixed(spark, sf001))
    (scan,) = scans_of(text, "tape_trades")
    pushed = re.search(r"PushedFilters: (.*)", scan).group(1)
    assert "StringStartsWith(symbol,ES)" in pushed
    assert "GreaterThanOrEqual(ts_event" in pushed and "LessThan(ts_event" in pushed


def test_blend_scans_each_source_once(spark, sf001):
    text = plan_text(big.big_trade_bubbles(spark, sf001))
    # The real side is materialized once, so the tape is not scanned again for the covered dates.
    assert len(scans_of(text, "tape_trades")) == 0
    assert len(scans_of(text, "second_bars")) == 1
    text = plan_text(charts.blend_cvd(spark, sf001))
    assert len(scans_of(text, "tape_trades")) == 1
    assert len(scans_of(text, "second_bars")) == 1


@pytest.mark.parametrize(
    "query",
    [trades.trade_events, big.big_trades, big.big_real_pct, charts.resample_bars, charts.cumulative_delta,
     charts.blend_footprint, charts.asof_daily_bars, big.big_trade_bubbles],
)
def test_no_python_in_operators(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_decoder_is_the_only_python(spark, tmp_path):
    from orderflow.sources.decode import decode_files
    from pyspark.sql import types as T

    files = spark.createDataFrame([(os.fspath(tmp_path / "a.bin"),)], "file_path string")
    schema = T.StructType([T.StructField("x", T.LongType())])
    text = plan_text(decode_files(files, lambda path: iter(()), schema))
    assert "MapInPandas" in text
