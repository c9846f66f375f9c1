"""Writing small hand-made input tables to a folder, for jobs that read tables by name."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

UTC = dt.timezone.utc

TAPE_SCHEMA = T.StructType(
    [
        T.StructField("sequence", T.LongType()),
        T.StructField("ts_event", T.TimestampType()),
        T.StructField("ts_recv", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("flags", T.LongType()),
        T.StructField("source_file", T.StringType()),
    ]
)
BARS_SCHEMA = T.StructType(
    [
        T.StructField("ts_event", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("source_file", T.StringType()),
    ]
)
FILES_SCHEMA = "file_path string, dataset_kind string, file_bytes bigint, modified_at timestamp"
REFS_SCHEMA = (
    "instrument_id string, symbol_root string, tick_size double, rth_tz string, rth_start string, "
    "rth_end string, daily_prefix string, min_size_real bigint, min_size_proxy bigint"
)
SHEET_SCHEMA = "sheet_name string, row_no int, c0 string, c1 string, c2 string, c3 string, c4 string, c5 string"


def ts(text: str) -> dt.datetime:
    """A UTC timestamp from ``YYYY-MM-DD HH:MM:SS[.fff]`` (naive UTC, as the session zone is UTC)."""
    return dt.datetime.fromisoformat(text)


def trade_file(day: str) -> str:
    return f"raw/trades/glbx-mdp3-{day}.trades.dbn.zst"


def bar_file(day: str) -> str:
    return f"raw/ohlcv-1s/glbx-mdp3-{day}.ohlcv-1s.dbn.zst"


def es_refs():
    return [("ES", "ES", 0.25, "America/New_York", "09:30", "16:00", "SPX", 50, 100)]


def write_tables(spark, tables: dict) -> str:
    """Write ``{name: (rows, schema)}`` as ``<name>.parquet`` into a new folder; returns the folder."""
    folder = tempfile.mkdtemp(prefix="orderflow-small-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
