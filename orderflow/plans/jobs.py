"""Writing jobs: trade and bar ingest, daily loads and incremental one-minute builds.

All of them follow one protocol on the store: write data (replacing only
the partitions this run produces), then append the partitions log, then the
coverage manifest.  A restarted run therefore at worst rebuilds partitions
whose log entry is missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.canonical import (
    BAR_OUTPUT,
    TRADE_OUTPUT,
    bar_files,
    canonical_bars,
    canonical_trades,
    rejected_trades,
    trade_files,
)
from orderflow.operators.daily import require_series
from orderflow.session import materialize, stored_copy
from orderflow.operators.sessions import RTH_END, RTH_START, RTH_TZ
from orderflow.sources.loads import BARS, TRADES, current_files, files_to_load, read_rows, refresh_partition_log, write_load
from orderflow.sources.logs import run_name
from orderflow.sources.store import (
    K,
    TableSpec,
    append_manifest,
    coverage_records,
    partition_log,
    path_exists,
    read_store_table,
    record_partitions,
    spec_hash,
    stored_partitions,
    table_path,
    write_partitioned,
)
from orderflow.sources.tables import bounded_broadcast

TRADES_SPEC = TableSpec(
    table="trades",
    source="raw_trades",
    fields=(list(TRADE_OUTPUT[3:]), f"RTH {RTH_TZ} Mon-Fri [{RTH_START},{RTH_END})", "{session}"),
)


def _keys_in(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.join(keys.select(*K).distinct(), list(K), "left_semi")


OHLCV_SPEC = TableSpec(table="ohlcv_1s", source="raw_ohlcv_1s", fields=("", "", "rth from instrument settings"), version="v1")


def ingest_trades(
    spark: SparkSession,
    tape: DataFrame,
    catalog: DataFrame,
    refs: DataFrame,
    store_root: str,
    files: DataFrame | None = None,
    spec: TableSpec = TRADES_SPEC,
) -> DataFrame:
    """Load canonical trades into ``<store_root>/trades``; returns all trades stored there.

    ``files`` (default: the latest delivery of every file date) are the files
    on offer.  Only those newer than the stored delivery of their date are
    loaded, and each replaces that delivery whole, also where it lacks an
    instrument, a session or all rows.  Other file dates stay as they are.
    Invalid rows go to quarantine with the reason (see ``quarantined_trades``).
    Coverage is recorded last; a run with nothing new adds nothing.
    """
    version = spec_hash(*spec.fields, spec.version)
    offered = trade_files(catalog) if files is None else files
    todo = stored_copy(files_to_load(spark, store_root, TRADES, offered, version), "trade_files")
    if not todo.isEmpty():
        load_trade_files(spark, tape, catalog, refs, store_root, run_name(), todo, version, new=True)
    return finish_trade_load(spark, store_root, spec)


def load_trade_files(
    spark: SparkSession, tape: DataFrame, catalog: DataFrame, refs: DataFrame, store_root: str, load: str, files: DataFrame,
    version: str | None = None, new: bool = False,
) -> None:
    """One load of ``files``; with a ``session`` column, each is loaded for the sessions listed only."""
    paths = files.select("file_path", "file_date").distinct()
    rows = canonical_trades(tape, catalog, refs, files=paths, keep_source=True).drop("file_date")
    listed = files.withColumnRenamed("file_path", "source_file")
    if "session" in files.columns:
        rows = rows.join(bounded_broadcast(listed.select("source_file", "session"), 100_000), ["source_file", "session"], "left_semi")
    quarantine_trades(store_root, load, rejected_trades(tape, catalog, refs, files=paths))
    write_load(spark, store_root, TRADES, load, rows, listed, version, new)


def finish_trade_load(spark: SparkSession, store_root: str, spec: TableSpec = TRADES_SPEC) -> DataFrame:
    """Brings the partitions log and the coverage up to date with the loads; returns the stored trades."""
    if refresh_partition_log(spark, store_root, TRADES, spec):
        append_manifest(spark, store_root, "trades", coverage_records(spark, store_root, "trades", spec))
    return read_rows(spark, store_root, TRADES).select(*TRADE_OUTPUT)


def quarantine_trades(store_root: str, load: str, rejected: DataFrame) -> None:
    """Sets the invalid rows of a load apart, by load and file date."""
    (
        rejected.withColumn("load", F.lit(load))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load", "file_date")
        .parquet(table_path(store_root, "_quarantine/trades"))
    )


def quarantined_trades(spark: SparkSession, store_root: str) -> DataFrame:
    """Invalid rows, with the reason, of the deliveries that count; those of replaced ones are left out."""
    current = current_files(spark, store_root, TRADES).select("source_file", "load").distinct()
    return spark.read.parquet(table_path(store_root, "_quarantine/trades")).join(current, ["source_file", "load"], "left_semi")


def ingest_bars(
    spark: SparkSession, bars: DataFrame, catalog: DataFrame, refs: DataFrame, store_root: str, files: DataFrame | None = None,
    spec: TableSpec = OHLCV_SPEC,
) -> DataFrame:
    """Load canonical one-second bars into ``<store_root>/ohlcv_1s``; returns all bars stored there.

    Of ``files`` (default: all dated ones) those not stored yet are loaded.  All files count together: a second delivered twice is stored
    twice.  Coverage is recorded last; a run with nothing new adds nothing.
    """
    version = spec_hash(*spec.fields, spec.version)
    offered = bar_files(catalog) if files is None else files
    todo = stored_copy(files_to_load(spark, store_root, BARS, offered, version), "bar_files")
    if not todo.isEmpty():
        rows = canonical_bars(bars, catalog, refs, files=todo, keep_source=True)
        write_load(spark, store_root, BARS, run_name(), rows, todo.withColumnRenamed("file_path", "source_file"), version, new=True)
    if refresh_partition_log(spark, store_root, BARS, spec):
        append_manifest(spark, store_root, BARS.name, coverage_records(spark, store_root, BARS.name, spec))
    return read_rows(spark, store_root, BARS).select(*BAR_OUTPUT)


def build_partitions(
    spark: SparkSession,
    source: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    store_root: str,
    table: str,
    spec: TableSpec,
    sort_cols,
    time_col: str = "bar_time",
    force: bool = False,
    one_file_per_partition: bool = True,
) -> DataFrame:
    """Build ``operator(source)`` for the source partitions not yet stored under ``spec``.

    Pending = source (instrument_id, session, date) minus partitions whose
    latest log entry has the current spec hash; ``force`` rebuilds all that
    ``source`` holds.  Other stored partitions stay as they are, also when
    the log is absent.  One
    aggregate over all pending dates (no loop over days), one write that
    replaces only those partitions, then the partitions log and whole-table
    coverage.  Nothing pending is success and writes nothing.  Returns the
    rows written by this run, read back.
    """
    path = table_path(store_root, table)
    has_log = partition_log(spark, store_root).where(F.col("table_name") == table).limit(1).count() > 0
    if not has_log and not path_exists(spark, path):
        todo, pending = source, None  # a new table: the partitions are those that this run writes
    elif force or not has_log:
        todo, pending = source, materialize(source.select(*K).distinct())
    else:
        pending = source.select(*K).distinct().join(stored_partitions(spark, store_root, table, spec), list(K),
                                                    "left_anti")
        # One row per partition, read three times below (emptiness, row selection, log): computed once.
        pending = materialize(pending)
        if pending.limit(1).count() == 0:
            return operator(source.limit(0))
        todo = _keys_in(source, pending)
    out = operator(todo)
    write_partitioned(out, path, sort_cols, one_file_per_partition=one_file_per_partition)
    written = read_store_table(spark, store_root, table, out.schema)
    if pending is not None:
        written = _keys_in(written, pending)
    record_partitions(spark, store_root, table, written, time_col, spec, attempted=pending)
    append_manifest(spark, store_root, table, coverage_records(spark, store_root, table, spec))
    return written.select(*out.columns)


def write_daily(
    spark: SparkSession,
    long: DataFrame,
    store_root: str,
    table: str = "daily_series",
    required=None,
    version: str = "v1",
    spec_fields=(),
) -> DataFrame:
    """Write long daily rows partitioned by (dataset_id, year); coverage with session DAILY.

    Required series are checked first, so a missing one stops the load before
    anything is written.  Partitioning by dataset as well as year keeps two
    loads from replacing each other's years.
    """
    require_series(spark, long, required or [])
    path = table_path(store_root, table)
    (
        long.repartition("dataset_id", "year")
        .sortWithinPartitions("dataset_id", "year", "series_id", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset_id", "year")
        .parquet(path)
    )
    stored = spark.read.parquet(path)
    datasets = long.select("dataset_id").distinct()
    written = stored.join(datasets, "dataset_id", "left_semi")
    text = F.concat_ws("|", F.col("dataset_id"), *[F.lit(str(f)) for f in spec_fields], F.lit(version))
    records = written.groupBy("dataset_id").agg(
        F.min("date").alias("d0"), F.max("date").alias("d1")
    ).select(
        F.col("dataset_id").alias("derived_id"),
        F.sha2(text, 256).alias("spec_hash"),
        F.lit("DAILY").alias("session"),
        F.col("d0").cast("timestamp").alias("coverage_start"),
        F.col("d1").cast("timestamp").alias("coverage_end"),
        F.concat(F.lit(path + "/dataset_id="), F.col("dataset_id")).alias("parquet_path"),
        F.to_json(F.struct(F.col("dataset_id"), F.lit(version).alias("version"))).alias("spec_json"),
    )
    append_manifest(spark, store_root, table, records)
    return written.select("dataset_id", "date", "series_id", "value", "year")
