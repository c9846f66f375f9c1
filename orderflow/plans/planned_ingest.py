"""Planned trade ingest: what is missing is chosen per session and loaded in the same run.

The log of loaded files (``orderflow.sources.loads``) says which file dates each session holds and under which spec, so the next plan leaves
them out, and a run that broke off goes on with the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.operators.profiling import latest_records
from orderflow.plans.files import plan_trade_ingest
from orderflow.plans.inputs import Inputs
from orderflow.plans.jobs import finish_trade_load, load_trade_files
from orderflow.session import fresh_dir, stored_copy
from orderflow.sources.loads import SESSIONS, TRADES, current_files, load_parts
from orderflow.sources.logs import run_name
from orderflow.sources.tables import small_rows


def session_hashes(log: DataFrame, table_name: str = "trades", changed: dict | None = None) -> dict:
    """The spec hash that each session's rows must have: that of its latest coverage record, unless ``changed`` gives another."""
    records = latest_records(log.where(F.col("table_name") == table_name)).select("session", "spec_hash")
    known = {r.session: r.spec_hash for r in small_rows(records, 1000, "manifest sessions")}
    return {session: "" for session in SESSIONS} | known | (changed or {})


def ingest_planned(
    spark: SparkSession,
    tape: DataFrame,
    catalog: DataFrame,
    refs: DataFrame,
    store_root: str,
    stored: DataFrame,
    log: DataFrame,
    instrument_id: str = "ES",
    changed_hashes: dict | None = None,
    files_per_load: int = 250,
    **choices,
) -> DataFrame:
    """Load the trade files that ``plan_trade_ingest`` chooses; returns what was loaded.

    ``stored`` and ``log`` list the dates and coverage known from before; dates that this store's log of loads holds under the current spec
    count as well.  ``choices`` are the plan's ``max_files`` and ``rth_include_date``.  Files go in loads of ``files_per_load`` dates, the
    earliest first, each complete before the next begins.  A file loaded again replaces the rows that it left for that session.

    One row per session and file date, with the rows of ``instrument_id`` stored from the file and their time range, taken from the log.
    """
    hashes = session_hashes(log, changed=changed_hashes)
    loaded = current_files(spark, store_root, TRADES).select("session", "file_date", F.col("version").alias("spec_hash"))
    plan = plan_trade_ingest(catalog, stored, log, instrument_id, current_hashes=hashes, loaded=loaded, **choices)
    version = F.create_map(*[F.lit(x) for pair in hashes.items() for x in pair])[F.col("session")]
    batch = F.floor((F.dense_rank().over(Window.orderBy("file_date")) - 1) / files_per_load)  # one row per file and session
    plan = plan.join(catalog.select("file_path", "modified_at"), "file_path").withColumns({"version": version, "batch": batch})
    plan, loads = stored_copy(plan, "ingest_plan"), []
    for number in range((plan.agg(F.max("batch")).first()[0] or 0) + 1 if not plan.isEmpty() else 0):
        loads.append(run_name())
        load_trade_files(spark, tape, catalog, refs, store_root, loads[-1], plan.where(F.col("batch") == number).drop("batch"), new=True)
    finish_trade_load(spark, store_root)
    rows = load_parts(spark, store_root, TRADES, loads).where(F.col("instrument_id") == instrument_id).groupBy("session", F.col("source_file").alias("file_path"))
    rows = rows.agg(F.sum("rows").alias("row_count"), F.min("first_ts").alias("first_event"), F.max("last_ts").alias("last_event"))
    out = plan.join(rows, ["session", "file_path"], "left").fillna(0, ["row_count"])
    return stored_copy(out.select("session", "file_date", "file_path", "row_count", "first_event", "last_event"), "loaded_files")


def trades_planned_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three runs on one store: the latest 20 dates and one forced date, then all that is missing, then regular hours again under a new spec."""
    inp = Inputs(spark, tables_dir)
    store, runs = fresh_dir(spark, "planned_ingest"), []
    for number, choices in enumerate(({"max_files": 20, "rth_include_date": "2024-01-10"}, {}, {"changed_hashes": {"RTH": "revised hours"}}), 1):
        loaded = ingest_planned(inp.spark, inp.tape, inp.catalog, inp.refs, store, inp.table("stored_dates"), inp.table("coverage_log"), **choices)
        runs.append(loaded.select(F.lit(number).alias("run"), "*"))
    return runs[0].unionByName(runs[1]).unionByName(runs[2])
