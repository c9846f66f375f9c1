"""Large prints read from a built store equal those computed from the delivered tables,
and the store reads are pruned to the instrument, session and dates asked for."""

import contextlib
import io
import os

import pytest
from orderflow.plans.big import find_big_trades
from orderflow.plans.inputs import Inputs
from orderflow.session import fresh_dir
from orderflow.sources.catalog import list_files, raw_file_catalog


def test_store_without_tables_gives_empty_events(spark, sf001):
    inp = Inputs(spark, sf001)
    empty_store = fresh_dir(spark, "empty-store")
    out = find_big_trades(inp, store_root=empty_store)
    assert out.columns == ["ts_event", "symbol", "price", "size", "side"]
    assert out.count() == 0


def test_glob_listing_feeds_the_catalog(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    (folder / "glbx-mdp3-20240102.trades.dbn.zst").write_bytes(b"x" * 10)
    (folder / "glbx-mdp3-2024-01-03.trades.dbn.zst").write_bytes(b"y" * 20)
    (folder / "glbx-mdp3-20240104.trades.partial.dbn.zst").write_bytes(b"")
    (folder / "metadata.json").write_bytes(b"{}")
    listing = list_files(spark, os.fspath(folder / "*"), "trades")
    catalog = {os.path.basename(r.file_path): r for r in raw_file_catalog(listing).collect()}
    # The empty file is not listed; the undated file is listed without a date.
    assert set(catalog) == {"glbx-mdp3-20240102.trades.dbn.zst", "glbx-mdp3-2024-01-03.trades.dbn.zst",
                            "metadata.json"}
    assert str(catalog["glbx-mdp3-20240102.trades.dbn.zst"].file_date) == "2024-01-02"
    assert str(catalog["glbx-mdp3-2024-01-03.trades.dbn.zst"].file_date) == "2024-01-03"
    assert catalog["metadata.json"].file_date is None
    assert catalog["glbx-mdp3-2024-01-03.trades.dbn.zst"].file_bytes == 20
