"""A dirty daily sheet, the wide table and the series checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderflow.operators.daily import daily_ohlc, daily_unpivot, missing_series, rejected_sheets, require_series, sheets_to_long
from tests.small_tables import SHEET_SCHEMA

# Sheet IDX: a header, a DATES marker, three dated rows (one empty) and a junk date.
IDX = [
    ("IDX", 0, "when", "IDX Index", "b", "c", "d", None),
    ("IDX", 1, "DATES", "o", "h", "l", "c", None),
    ("IDX", 2, "2024-01-02", "10", "12", "9", "11", None),
    ("IDX", 3, "2024-01-03 16:00:00", "11", "#N/A", "NaN", " 12 ", None),
    ("IDX", 4, "2024-01-04", "", "", "", "", None),
    ("IDX", 5, "not a date", "1", "2", "3", "4", None),
]


@pytest.fixture(scope="module")
def idx(spark):
    return spark.createDataFrame(IDX, SHEET_SCHEMA)


def test_dirty_sheet(idx):
    rows = sheets_to_long(idx).orderBy("date", "series_id").collect()
    got = [(r.date.isoformat(), r.series_id, r.value) for r in rows]
    assert got == [
        ("2024-01-02", "IDX|close", 11.0), ("2024-01-02", "IDX|high", 12.0), ("2024-01-02", "IDX|low", 9.0),
        ("2024-01-02", "IDX|open", 10.0), ("2024-01-03", "IDX|close", 12.0), ("2024-01-03", "IDX|open", 11.0),
    ]


def test_first_data_col_prefix(idx):
    ids = {r.series_id for r in sheets_to_long(idx, prefix_mode="first_data_col").collect()}
    assert ids == {"IDX Index|open", "IDX Index|high", "IDX Index|low", "IDX Index|close"}


def test_required_series(spark, idx):
    long = sheets_to_long(idx)
    assert [r.series_id for r in missing_series(spark, long, ["IDX|open", "IDX|volume"]).collect()] == ["IDX|volume"]
    with pytest.raises(ValueError):
        require_series(spark, long, ["IDX|volume"])


@pytest.mark.parametrize("n_cols", [2, 3])
def test_unsupported_column_counts(spark, n_cols):
    cells = [None] * 5
    header = ["H"] + [""] * (n_cols - 1) + [None] * (5 - n_cols)
    rows = [("BAD", 0, "Dates", *header), ("BAD", 1, "2024-01-02", *(["1"] * n_cols + cells[n_cols:]))]
    with pytest.raises(ValueError):
        sheets_to_long(spark.createDataFrame(rows, SHEET_SCHEMA))


def test_sheet_without_rows_fails(spark):
    rows = [("Z", 0, "Dates", "Z Index", None, None, None, None), ("Z", 1, "DATES", "Last", None, None, None, None)]
    with pytest.raises(ValueError):
        sheets_to_long(spark.createDataFrame(rows, SHEET_SCHEMA))


def test_unpivot_drops_null_and_nan(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 2), 1.0, None), (dt.date(2024, 1, 3), float("nan"), 2.0)], "obs_date date, a double, b double"
    )
    got = sorted((r.date.isoformat(), r.series_id, r.value) for r in daily_unpivot(df, ["a", "b"]).collect())
    assert got == [("2024-01-02", "a", 1.0), ("2024-01-03", "b", 2.0)]
    with pytest.raises(ValueError):
        daily_unpivot(df, ["a", "missing"])


def test_daily_ohlc_last_is_close(spark):
    long = spark.createDataFrame(
        [(dt.date(2024, 1, 2), "VIX|last", 13.0), (dt.date(2024, 1, 2), "SPX|open", 1.0),
         (dt.date(2024, 1, 2), "SPX|close", 2.0)],
        "date date, series_id string, value double",
    )
    mapping = spark.createDataFrame([("VX", "VIX"), ("ES", "SPX"), ("NQ", None)], "instrument_id string, daily_prefix string")
    got = {r.instrument_id: (r.open, r.close, r.volume) for r in daily_ohlc(long, mapping).collect()}
    assert got == {"VX": (None, 13.0, None), "ES": (1.0, 2.0, None)}


def test_rejected_sheets_and_their_reasons(spark):
    rows = IDX + [
        ("TWO", 0, "Dates", "a", "b", None, None, None), ("TWO", 1, "2024-01-02", "1", "2", None, None, None),
        ("BARE", 0, "Dates", "a", None, None, None, None), ("BARE", 1, "2024-01-02", "#N/A", "7", None, None, None),
    ]
    found = rejected_sheets(spark.createDataFrame(rows, SHEET_SCHEMA)).collect()
    assert {r.sheet_name: r.reason for r in found} == {"TWO": "2 data columns", "BARE": "no dated values"}
