"""Second runs over a store that already holds data: what they don't touch stays."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from orderflow.operators.canonical import canonical_trades
from orderflow.operators.resample import candles_with_delta
from orderflow.plans.inputs import Inputs
from orderflow.plans.jobs import build_partitions, ingest_trades
from orderflow.plans.trades import trades_incremental_ingest
from orderflow.sources.catalog import raw_file_catalog
from orderflow.sources.store import TableSpec, partition_log, table_coverage
from tests.compare import Result, assert_same_rows
from tests.small_tables import FILES_SCHEMA, REFS_SCHEMA, TAPE_SCHEMA, es_refs, trade_file, ts

LISTED = dt.datetime(2024, 1, 9)


def test_default_ingest_keeps_dates_that_are_no_longer_listed(spark):
    """The file of 01-03 begins on the evening of 01-02, a date that the earlier file's rows share."""
    store = tempfile.mkdtemp(prefix="orderflow-store-")
    refs = spark.createDataFrame(es_refs(), REFS_SCHEMA)

    def load(day, prints):
        rows = [(i, ts(t), ts(t), "ESH4", 4800.0, 1, "A", 0, trade_file(day)) for i, t in prints]
        catalog = raw_file_catalog(spark.createDataFrame([(trade_file(day), "trades", 10, LISTED)], FILES_SCHEMA))
        ingest_trades(spark, spark.createDataFrame(rows, TAPE_SCHEMA), catalog, refs, store)

    load("20240102", [(1, "2024-01-01 23:30:00"), (2, "2024-01-02 15:00:00")])
    load("20240103", [(3, "2024-01-02 23:30:00"), (4, "2024-01-03 15:00:00")])
    stored = spark.read.parquet(f"{store}/trades").where("session = 'FULL'")
    assert sorted(r.sequence for r in stored.collect()) == [1, 2, 3, 4]
    logged = partition_log(spark, store).where("session = 'FULL'").orderBy(F.desc("written_at"), "part_date")
    assert [(r.part_date.day, r["rows"]) for r in logged.limit(2).collect()] == [(2, 2), (3, 1)]


def test_newer_delivery_replaces_the_older_one_whole(spark):
    """The second delivery of 01-03 lacks NQ, the third is older than the second, and the last has no rows at all."""
    store = tempfile.mkdtemp(prefix="orderflow-store-")
    refs = spark.createDataFrame([*es_refs(), ("NQ", "NQ", 0.25, "America/New_York", "09:30", "16:00", None, 50, 100)], REFS_SCHEMA)

    def load(name, hour, prints):
        rows = [(i, ts(t), ts(t), symbol, 4800.0, 1, "A", 0, trade_file(name)) for i, t, symbol in prints]
        catalog = raw_file_catalog(spark.createDataFrame([(trade_file(name), "trades", 10, LISTED.replace(hour=hour))], FILES_SCHEMA))
        stored = ingest_trades(spark, spark.createDataFrame(rows, TAPE_SCHEMA), catalog, refs, store)
        covered = table_coverage(spark, store, "trades").where("session = 'FULL'").collect()
        return sorted(r.sequence for r in stored.where("session = 'FULL'").collect()), {r.instrument_id: r.row_count for r in covered}

    assert load("20240102", 1, [(1, "2024-01-02 20:00:00", "ESH4")]) == ([1], {"ES": 1})
    first = [(2, "2024-01-02 23:30:00", "NQH4"), (3, "2024-01-03 15:00:00", "ESH4"), (4, "2024-01-03 15:00:00", "NQH4")]
    assert load("20240103", 1, first) == ([1, 2, 3, 4], {"ES": 2, "NQ": 2})
    assert load("20240103.r2", 3, [(5, "2024-01-03 15:00:00", "ESH4")]) == ([1, 5], {"ES": 2})
    n_logged = partition_log(spark, store).count()
    assert load("20240103.r1", 2, first) == ([1, 5], {"ES": 2})
    assert partition_log(spark, store).count() == n_logged
    assert load("20240103.r4", 4, []) == ([1], {"ES": 1})


def test_late_deliveries_equal_one_ingest_of_everything(spark, sf001):
    inp = Inputs(spark, sf001)
    listing = inp.listing.unionByName(inp.table("late_files"))
    expected = canonical_trades(inp.tape.unionByName(inp.table("late_trades")), raw_file_catalog(listing), inp.refs)
    assert_same_rows(trades_incremental_ingest(spark, sf001), Result(expected.columns, expected.collect()))


def test_forced_build_touches_only_its_own_partitions(spark):
    store = tempfile.mkdtemp(prefix="orderflow-store-")
    source = spark.createDataFrame(
        [(i, "FULL", dt.date(2024, 1, 2), ts("2024-01-02 15:00:00")) for i in ("ES", "NQ")],
        "instrument_id string, session string, date date, bar_time timestamp",
    )
    build = lambda rows, version, **options: build_partitions(
        spark, rows, lambda df: df, store, "bars", TableSpec("bars", "rows", (), version=version), ["bar_time"], **options
    ).collect()
    assert len(build(source, "v1")) == 2
    assert [r.instrument_id for r in build(source.where("instrument_id = 'ES'"), "v2", force=True)] == ["ES"]
    assert spark.read.parquet(f"{store}/bars").count() == 2
    assert [r.instrument_id for r in build(source, "v2")] == ["NQ"]


def test_window_over_midnight_has_one_candle_with_the_whole_delta(spark):
    candle = spark.createDataFrame(
        [("ES", "FULL", dt.date(2024, 1, 2), ts("2024-01-02 23:55:00"), "ESH4", 1.0, 2.0, 1.0, 2.0, 9, 3)],
        "instrument_id string, session string, date date, bar_time timestamp, symbol string, open double, high double, low double, "
        "close double, volume bigint, tick_count int",
    )
    delta = spark.createDataFrame(
        [("ES", "FULL", dt.date(2024, 1, d), ts("2024-01-02 23:55:00"), "ESH4", buy, sell, buy - sell) for d, buy, sell in ((2, 5, 1), (3, 2, 4))],
        "instrument_id string, session string, date date, bar_time timestamp, symbol string, buy_volume bigint, sell_volume bigint, delta bigint",
    )
    rows = candles_with_delta(candle, delta).collect()
    assert [(r.buy_volume, r.sell_volume, r.delta) for r in rows] == [(7, 5, 2)]
