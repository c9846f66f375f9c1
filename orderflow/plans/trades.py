"""Jobs over the trade tape: canonical ingest, session tags, signed events, footprint and delta."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.canonical import canonical_trades, rows_of_files, trade_files, validate_trades
from orderflow.operators.corrections import delivery_changes
from orderflow.operators.fills import replay_orders
from orderflow.operators.flow import cvd_1m, footprint_1m, trade_events as signed_events
from orderflow.operators.sessions import tag_trade_sessions
from orderflow.plans.inputs import Inputs
from orderflow.plans.jobs import build_partitions, ingest_trades
from orderflow.session import fresh_dir
from orderflow.sources.catalog import raw_file_catalog
from orderflow.sources.store import TableSpec

# Contracts of the orders whose fills are replayed.
ORDER_SIZES = (10, 50, 200, 1000)

# Version tag of the one-minute trade metric tables.
METRICS_VERSION = "v1"


def metric_spec(table: str, metric: str, buy_code: int) -> TableSpec:
    """Spec of a real metric table: ids, instrument, metric, ``1m``, buy code and version."""
    return TableSpec(table=table, source="trades", fields=(metric, "1m", f"buy_code={buy_code}"),
                     version=METRICS_VERSION)


def trades_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the whole trade tape into a fresh store and return the stored canonical trades."""
    inp = Inputs(spark, tables_dir)
    store = fresh_dir(spark, "trades_ingest")
    return ingest_trades(inp.spark, inp.tape, inp.catalog, inp.refs, store)


def trades_incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the tape, then the late and repeated deliveries into the same store; returns all trades stored after both."""
    inp = Inputs(spark, tables_dir)
    store = fresh_dir(spark, "trades_incremental")
    ingest_trades(inp.spark, inp.tape, inp.catalog, inp.refs, store)
    return ingest_trades(inp.spark, inp.table("late_trades"), raw_file_catalog(inp.table("late_files")), inp.refs, store)


def delivery_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the vendor added, removed and corrected each time a trade file was delivered again."""
    inp = Inputs(spark, tables_dir)
    files = raw_file_catalog(inp.listing.unionByName(inp.table("late_files"))).where("dataset_kind = 'trades'")
    return delivery_changes(inp.tape.unionByName(inp.table("late_trades")), files)


def order_fill_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills and slippage of orders that take a tenth of the volume of each contract's regular hours."""
    inp = Inputs(spark, tables_dir)
    return replay_orders(canonical_trades(inp.tape, inp.catalog, inp.refs, only_session="RTH"), inp.refs, ORDER_SIZES)


def trade_session_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid trade with its UTC trade date and regular-hours flag (before the session split)."""
    inp = Inputs(spark, tables_dir)
    rows = rows_of_files(inp.tape, trade_files(inp.catalog))
    valid = validate_trades(rows, inp.refs).where(F.col("reject_reason").isNull())
    return tag_trade_sessions(valid).select("instrument_id", "sequence", "ts_event", "symbol", "date", "is_rth")


def trade_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical trades as B / S / N events, spreads dropped."""
    inp = Inputs(spark, tables_dir)
    return signed_events(canonical_trades(inp.tape, inp.catalog, inp.refs))


def _build_metric(spark, tables_dir, table, operator, sort_cols, buy_code=1) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    store = fresh_dir(spark, table)
    trades = canonical_trades(inp.tape, inp.catalog, inp.refs)
    spec = metric_spec(table, table.split("_")[0], buy_code)
    return build_partitions(inp.spark, trades, lambda t: operator(t, buy_code), store, table, spec, sort_cols)


def footprint_real_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build per-minute buy and sell volume at each price from trades (buy_code 1)."""
    return _build_metric(spark, tables_dir, "footprint_base_1m", footprint_1m, ["bar_time", "symbol", "price"])


def cvd_real_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build per-minute buy, sell and delta from trades (buy_code 1)."""
    return _build_metric(spark, tables_dir, "cvd_1m", cvd_1m, ["bar_time", "symbol"])
