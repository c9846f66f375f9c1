"""Session edges across the New York clock change, side codes and file dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderflow.functions.files import file_date_from_name
from orderflow.functions.sessions import in_regular_hours, local_date
from orderflow.functions.sides import encode_side_text
from orderflow.functions.time import bucket_start, utc_date

# (UTC time, regular hours, trade date, bar date).
EDGES = [
    ("2025-03-07 13:30:00", False, "2025-03-07", "2025-03-07"),
    ("2025-03-07 14:30:00", True, "2025-03-07", "2025-03-07"),
    ("2025-03-08 15:00:00", False, "2025-03-08", "2025-03-08"),
    ("2025-03-10 13:30:00", True, "2025-03-10", "2025-03-10"),
    ("2025-03-10 19:59:59", True, "2025-03-10", "2025-03-10"),
    ("2025-03-10 20:00:00", False, "2025-03-10", "2025-03-10"),
    ("2025-03-11 01:00:00", False, "2025-03-11", "2025-03-10"),
    ("2025-12-25 15:00:00", True, "2025-12-25", "2025-12-25"),
]


def test_session_edges(spark):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(t),) for t, *_ in EDGES], "ts timestamp")
    rows = df.select(
        in_regular_hours(F.col("ts"), "America/New_York", "09:30", "16:00").alias("rth"),
        utc_date(F.col("ts")).alias("trade_date"),
        local_date(F.col("ts"), "America/New_York").alias("bar_date"),
    ).collect()
    got = [(r.rth, r.trade_date.isoformat(), r.bar_date.isoformat()) for r in rows]
    assert got == [(rth, td, bd) for _, rth, td, bd in EDGES]


def test_side_codes(spark):
    sides = ["A", "B", "N", "a", " B", "2", "X", None, "-1", "123456"]
    df = spark.createDataFrame([(s,) for s in sides], "side string")
    got = [r.code for r in df.select(encode_side_text(F.col("side")).alias("code")).collect()]
    assert got == [1, 2, 0, None, None, 2, None, None, -1, None]


@pytest.mark.parametrize(
    "name,expected",
    [
        ("raw/glbx-mdp3-20240105.trades.dbn.zst", "2024-01-05"),
        ("raw/glbx-mdp3-2024-01-10.trades.dbn.zst", "2024-01-10"),
        ("raw/glbx-mdp3-2024_01_10.trades.dbn.zst", "2024-01-10"),
        ("raw/glbx-mdp3-20240226.trades.s000.r2.dbn.zst", "2024-02-26"),
        ("raw/metadata.s000.json", None),
        ("raw/glbx-mdp3-20240230.trades.dbn.zst", None),
        ("raw/2024-01-05/metadata.json", None),
    ],
)
def test_file_dates(spark, name, expected):
    (row,) = spark.createDataFrame([(name,)], "p string").select(file_date_from_name(F.col("p")).alias("d")).collect()
    assert (row.d.isoformat() if row.d else None) == expected


def test_buckets_align_to_epoch(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 14, 33, 59),), (dt.datetime(1969, 12, 31, 23, 58),)],
                               "ts timestamp")
    got = [r.b for r in df.select(bucket_start(F.col("ts"), 300).alias("b")).collect()]
    assert got == [dt.datetime(2024, 1, 2, 14, 30), dt.datetime(1969, 12, 31, 23, 55)]
    shifted = [r.b for r in df.select(bucket_start(F.col("ts"), 300, 60).alias("b")).collect()]
    assert shifted[0] == dt.datetime(2024, 1, 2, 14, 31)
