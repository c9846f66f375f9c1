"""Logs stay short to read after many runs, and a copied store leaves replaced rows behind."""

import datetime as dt

from orderflow.plans.jobs import ingest_trades
from orderflow.session import fresh_dir
from orderflow.sources import logs
from orderflow.sources.catalog import raw_file_catalog
from orderflow.sources.loads import TRADES, copy_current, current_parts, read_rows
from tests.compare import Result, assert_same_rows
from tests.small_tables import FILES_SCHEMA, REFS_SCHEMA, TAPE_SCHEMA, es_refs, trade_file, ts


def test_read_opens_few_files_after_many_runs(spark, monkeypatch):
    monkeypatch.setattr(logs, "MOST_APPENDS", 4)
    root, schema = fresh_dir(spark, "logs"), "key int, run int"
    latest = lambda entries: entries.groupBy("key").agg({"run": "max"}).toDF("key", "run")
    for run in range(30):
        logs.append_log(root, "test", logs.run_name(), spark.createDataFrame([(run % 3, run)], schema))
        logs.shorten_log(spark, root, "test", schema, latest)
        log = logs.read_log(spark, root, "test", schema)
        assert len(log.inputFiles()) <= 6
    assert {tuple(r) for r in latest(log).collect()} == {(0, 27), (1, 28), (2, 29)}


def test_unfinished_append_is_not_read(spark):
    root = fresh_dir(spark, "logs")
    logs.append_log(root, "test", "b1", spark.createDataFrame([(1,)], "key int"))
    spark.createDataFrame([(2,)], "key int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/_log/test/b2")
    assert [r.key for r in logs.read_log(spark, root, "test", "key int").collect()] == [1]


def test_copied_store_has_no_replaced_rows(spark, monkeypatch):
    monkeypatch.setattr(logs, "MOST_APPENDS", 2)
    store, target = fresh_dir(spark, "replaced"), fresh_dir(spark, "copied")
    refs = spark.createDataFrame(es_refs(), REFS_SCHEMA)
    for hour, (name, sizes) in enumerate([("20240103", (1, 2)), ("20240103.r2", (3,)), ("20240104", (4,)), ("20240104.r2", ()), ("20240105", (5,))]):
        rows = [(i, ts(f"2024-01-0{name[7]} 15:00:00"), None, "ESH4", 1.0, size, "A", 0, trade_file(name)) for i, size in enumerate(sizes)]
        listing = spark.createDataFrame([(trade_file(name), "trades", 10, dt.datetime(2024, 1, 9, hour))], FILES_SCHEMA)
        ingest_trades(spark, spark.createDataFrame(rows, TAPE_SCHEMA), raw_file_catalog(listing), refs, store)
    kept = read_rows(spark, store, TRADES).drop("load")
    assert sorted(r["size"] for r in kept.where("session = 'FULL'").collect()) == [3, 5]
    copy_current(spark, store, target, TRADES)
    assert_same_rows(read_rows(spark, target, TRADES).drop("load"), Result(kept.columns, kept.collect()))
    assert spark.read.parquet(f"{target}/trades").count() == kept.count() == 4 < spark.read.parquet(f"{store}/trades").count()
    assert current_parts(spark, target, TRADES).count() == 4
