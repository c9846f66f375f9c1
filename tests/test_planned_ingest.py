"""The planned ingest loads what each session lacks, goes on after a broken run, and obeys limits and spec changes."""

import datetime as dt

import pytest

from orderflow.plans import planned_ingest
from orderflow.plans.jobs import quarantined_trades
from orderflow.plans.planned_ingest import ingest_planned
from orderflow.session import fresh_dir
from orderflow.sources.catalog import raw_file_catalog
from orderflow.sources.loads import TRADES, read_rows
from tests.small_tables import FILES_SCHEMA, REFS_SCHEMA, TAPE_SCHEMA, es_refs, trade_file, ts

LISTED = dt.datetime(2024, 1, 9)


@pytest.fixture()
def ingest(spark):
    """Files of Thursday the 4th to Monday the 8th but Saturday; the 4th is known to be stored from before."""
    days, store = ("20240104", "20240105", "20240107", "20240108"), fresh_dir(spark, "planned")
    catalog = raw_file_catalog(spark.createDataFrame([(trade_file(d), "trades", 10, LISTED) for d in days], FILES_SCHEMA))
    rows = [(i, ts(f"{d[:4]}-{d[4:6]}-{d[6:]} 15:00:00"), None, "ESH4", 1.0, i + 1, side, 0, trade_file(d)) for i, d in enumerate(days) for side in "AX"]
    tape, refs = spark.createDataFrame(rows, TAPE_SCHEMA), spark.createDataFrame(es_refs(), REFS_SCHEMA)
    stored = spark.createDataFrame(
        [("trades", "ES", s, dt.date(2024, 1, 4), LISTED) for s in ("FULL", "RTH")],
        "table_name string, instrument_id string, session string, part_date date, written_at timestamp",
    )
    log = spark.createDataFrame(
        [(i, "trades_es", "trades", "h1", s, LISTED, LISTED, "p", LISTED, "{}") for i, s in enumerate(("FULL", "RTH"))],
        "log_id bigint, derived_id string, table_name string, spec_hash string, session string, "
        "coverage_start timestamp, coverage_end timestamp, parquet_path string, created_at timestamp, spec_json string",
    )

    def run(**options):
        found = ingest_planned(spark, tape, catalog, refs, store, stored, log, **options).collect()
        return sorted((r.session, r.file_date.day, r.row_count) for r in found)

    run.store = store
    return run


def test_runs_load_only_what_is_missing(spark, ingest):
    assert ingest(max_files=1, rth_include_date="2024-01-04") == [("FULL", 8, 1), ("RTH", 4, 1), ("RTH", 8, 1)]
    assert ingest() == [("FULL", 5, 1), ("FULL", 7, 1), ("RTH", 5, 1)]
    assert ingest() == []
    revised = {"RTH": "h2"}
    assert ingest(changed_hashes=revised) == [("RTH", 4, 1), ("RTH", 5, 1), ("RTH", 8, 1)]
    assert ingest(changed_hashes=revised) == []
    rows = sorted((r.session, r.date.day) for r in read_rows(spark, ingest.store, TRADES).collect())
    assert rows == [("FULL", 5), ("FULL", 7), ("FULL", 8), ("RTH", 4), ("RTH", 5), ("RTH", 8)]
    assert {r.reject_reason for r in quarantined_trades(spark, ingest.store).collect()} == {"invalid side"}


def test_broken_run_goes_on_with_the_rest(ingest, monkeypatch):
    load, calls = planned_ingest.load_trade_files, []

    def second_fails(*args, **options):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        load(*args, **options)

    monkeypatch.setattr(planned_ingest, "load_trade_files", second_fails)
    with pytest.raises(RuntimeError):
        ingest(files_per_load=1)
    monkeypatch.setattr(planned_ingest, "load_trade_files", load)
    assert ingest(files_per_load=1) == [("FULL", 7, 1), ("FULL", 8, 1), ("RTH", 8, 1)]
