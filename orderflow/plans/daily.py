"""Jobs over daily indicator data: the wide table and the vendor sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators.daily import daily_ohlc as ohlc_of
from orderflow.operators.daily import BROADCAST_MAX_SHEETS, daily_unpivot, missing_series as absent_series, rejected_sheets, sheets_to_long
from orderflow.operators.daily import series_summary as summary_of
from orderflow.operators.daily import top_series as top_of
from orderflow.plans.inputs import Inputs
from orderflow.plans.jobs import write_daily
from orderflow.session import fresh_dir
from orderflow.sources.store import table_path
from orderflow.sources.tables import small_rows

# Series columns of the wide daily table.
WIDE_SERIES = (
    "vix_close", "dxy_close", "ust10y_yield", "ust2y_yield", "spx_close", "wti_close", "gold_close",
    "hy_oas", "fed_funds", "eurusd", "nky_close", "be10y", "move_index", "copper_close",
)

# Series a sheets load is checked for.
REQUIRED_SERIES = ("VIX|last", "SPX|close", "SPX|volume", "DXY|volume", "CL1|close", "NKY|close", "EMPTY|last")


def wide_long(inp: Inputs, dataset_id: str = "daily_wide") -> DataFrame:
    return daily_unpivot(inp.table("daily_wide"), WIDE_SERIES, dataset_id=dataset_id)


def sheets_long(inp: Inputs, prefix_mode: str = "sheet_name", dataset_id: str = "daily_sheets", sheets=None) -> DataFrame:
    """Long rows of every sheet that can be loaded, or of the named ``sheets``, of which each must be loadable."""
    cells = inp.table("sheet_cells")
    left_out = [] if sheets is not None else small_rows(rejected_sheets(cells), BROADCAST_MAX_SHEETS, "rejected sheets")
    return sheets_to_long(cells, prefix_mode, dataset_id, sheets=sheets, exclude_sheets=[r.sheet_name for r in left_out])


def daily_wide_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot the wide daily table and write it by (dataset_id, year) into a fresh store."""
    inp = Inputs(spark, tables_dir)
    return write_daily(inp.spark, wide_long(inp), fresh_dir(spark, "daily_wide"), spec_fields=(",".join(WIDE_SERIES),))


def daily_sheets_ingest(spark: SparkSession, tables_dir: str, required=(), sheets=None) -> DataFrame:
    """Clean and stack the vendor sheets and write them by (dataset_id, year) into a fresh store.

    A missing series of ``required`` stops the load before it writes.  Sheets
    left out are listed with the reason in the store's ``_quarantine/sheets``.
    """
    inp = Inputs(spark, tables_dir)
    store = fresh_dir(spark, "daily_sheets")
    written = write_daily(inp.spark, sheets_long(inp, sheets=sheets), store, required=required, spec_fields=("sheet_name",))
    if sheets is None:
        rejected_sheets(inp.table("sheet_cells")).write.parquet(table_path(store, "_quarantine/sheets"))
    return written


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, series and date range of the wide load and of the sheets load."""
    inp = Inputs(spark, tables_dir)
    return summary_of(wide_long(inp).unionByName(sheets_long(inp)))


def top_series(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` sheet series with the most rows."""
    return top_of(sheets_long(Inputs(spark, tables_dir)), n)


def missing_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required series absent from the sheets load (a non-empty result stops the load)."""
    inp = Inputs(spark, tables_dir)
    return absent_series(inp.spark, sheets_long(inp), REQUIRED_SERIES)


def daily_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLCV per instrument from the sheet series named by its daily prefix."""
    inp = Inputs(spark, tables_dir)
    return ohlc_of(sheets_long(inp), inp.refs)
