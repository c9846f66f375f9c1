"""Tables of delivered rows that grow by loads, and a log of loaded files that says which rows count.

Every load writes folders of its own::

    <root>/<table>/instrument_id=../session=../date=../load=..   rows, with the file they came from
    <root>/_log/<table>_parts    rows and time range by file and partition
    <root>/_log/<table>_files    the files loaded, by session; written last, it makes the load visible

No load reads or overwrites rows of another.  A load that stopped halfway is invisible, and running it again under its name replaces what it
left.  Partitions and their time ranges are listed from the log, without reading rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.sources.logs import append_log, read_log, shorten_log
from orderflow.sources.store import K, TableSpec, append_partition_log, latest_partition_log, read_store_table, table_path, write_partitioned
from orderflow.sources.tables import bounded_broadcast

SESSIONS = ("FULL", "RTH")
_FILES_SCHEMA = "source_file string, session string, file_date date, modified_at timestamp, version string, load string"
_PARTS_SCHEMA = (
    "source_file string, instrument_id string, session string, date date, rows bigint, first_ts timestamp, last_ts timestamp, load string"
)
#: Longer lists of files are joined by shuffle.
_MAX_BROADCAST_FILES = 100_000


@dataclass(frozen=True)
class LoadedTable:
    """``newest_only``: a newer delivery of a file date replaces the older one whole; else all files count together."""

    name: str
    columns: str
    sort_cols: tuple
    newest_only: bool

    @property
    def schema(self) -> str:
        return f"{self.columns}, source_file string, instrument_id string, session string, date date, load string"


TRADES = LoadedTable(
    "trades", "ts_event timestamp, ts_recv timestamp, symbol string, price double, size bigint, side smallint, sequence bigint, flags bigint",
    ("ts_event", "sequence"), newest_only=True,
)
BARS = LoadedTable(
    "ohlcv_1s", "ts_event timestamp, symbol string, open double, high double, low double, close double, volume bigint", ("ts_event", "symbol"),
    newest_only=False,
)


def _current(table: LoadedTable, files: DataFrame) -> DataFrame:
    newest = Window.partitionBy("file_date" if table.newest_only else "source_file", "session")
    newest = newest.orderBy(F.desc("modified_at"), F.desc("source_file"), F.desc("load"))
    return files.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")


def current_files(spark: SparkSession, root: str, table: LoadedTable) -> DataFrame:
    """The loaded files whose rows count, by session."""
    return _current(table, read_log(spark, root, f"{table.name}_files", _FILES_SCHEMA))


def _of_current_files(spark: SparkSession, root: str, table: LoadedTable, rows: DataFrame) -> DataFrame:
    current = bounded_broadcast(current_files(spark, root, table).select("source_file", "session", "load"), _MAX_BROADCAST_FILES)
    return rows.join(current, ["source_file", "session", "load"], "left_semi")


def read_rows(spark: SparkSession, root: str, table: LoadedTable) -> DataFrame:
    """The stored rows that count; filters on instrument, session and date prune partitions."""
    return _of_current_files(spark, root, table, read_store_table(spark, root, table.name, table.schema))


def current_parts(spark: SparkSession, root: str, table: LoadedTable) -> DataFrame:
    """Rows and time range by file, instrument, session and date, from the log alone."""
    return _of_current_files(spark, root, table, read_log(spark, root, f"{table.name}_parts", _PARTS_SCHEMA))


def load_parts(spark: SparkSession, root: str, table: LoadedTable, loads: list[str]) -> DataFrame:
    """Rows and time range by file and partition of the named loads."""
    return read_log(spark, root, f"{table.name}_parts", _PARTS_SCHEMA).where(F.col("load").isin(loads))


def partitions(spark: SparkSession, root: str, table: LoadedTable) -> DataFrame:
    """Partitions that hold rows, with ``sources``: a digest that changes when a file adds rows to the partition or takes them away."""
    files = F.sort_array(F.collect_list(F.concat_ws(" ", "source_file", "load")))
    return current_parts(spark, root, table).groupBy(*K).agg(F.sha2(F.concat_ws("\n", files), 256).alias("sources"))


def files_to_load(spark: SparkSession, root: str, table: LoadedTable, files: DataFrame, version: str) -> DataFrame:
    """Those of ``files`` (file_path, file_date, modified_at) that some session lacks: newer than what it holds, or stored under another
    ``version`` of the rules."""
    held = current_files(spark, root, table).withColumn("file_path", F.col("source_file"))
    key = "file_date" if table.newest_only else "file_path"
    held = held.groupBy(key).agg(
        F.count(F.lit(1)).alias("_sessions"), F.min(F.struct("modified_at", "source_file")).alias("_held"),
        F.max(F.col("version") != version).alias("_outdated"),
    )
    offered = F.struct("modified_at", F.col("file_path").alias("source_file"))
    lacking = F.col("_held").isNull() | (offered > F.col("_held"))
    lacking = lacking | ((offered == F.col("_held")) & (F.col("_outdated") | (F.col("_sessions") < len(SESSIONS))))
    return files.join(held, key, "left").where(lacking).select(*files.columns)


def write_load(
    spark: SparkSession, root: str, table: LoadedTable, load: str, rows: DataFrame, files: DataFrame, version: str | None = None, new: bool = False
) -> None:
    """Adds ``rows`` (in the table's columns, with source_file) of ``files`` (source_file, file_date, modified_at).

    ``files`` without rows count too: they replace an older delivery by nothing.  They may have a ``session`` that they were loaded for
    (default: both) and a ``version`` of their own.  Names of loads sort in the order of the loads.  ``new`` says that no earlier run can have
    written under this name.
    """
    name = F.lit(load).alias("load")
    write_partitioned(rows.select("*", name), table_path(root, table.name), table.sort_cols, (*K, "load"), False, new)
    written = read_store_table(spark, root, table.name, table.schema).where(F.col("load") == load)
    parts = written.groupBy("source_file", *K).agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts_event").alias("first_ts"), F.max("ts_event").alias("last_ts")
    )
    session = F.col("session") if "session" in files.columns else F.explode(F.array(*map(F.lit, SESSIONS))).alias("session")
    listed = files.select("source_file", session, "file_date", "modified_at", F.lit(version).alias("version") if version else F.col("version"))
    append_log(root, f"{table.name}_parts", load, parts.select("*", name))
    append_log(root, f"{table.name}_files", load, listed.select("*", name))
    # Parts first: a part whose file is replaced later is left out by readers.
    shorten_log(spark, root, f"{table.name}_parts", _PARTS_SCHEMA, lambda entries: _of_current_files(spark, root, table, entries))
    shorten_log(spark, root, f"{table.name}_files", _FILES_SCHEMA, lambda entries: _current(table, entries))


def refresh_partition_log(spark: SparkSession, root: str, table: LoadedTable, spec: TableSpec) -> bool:
    """Logs the partitions whose rows or time range differ from their last entry, emptied ones with 0 rows; tells whether there were any.

    Compares the logs, not the rows, and so also makes up for a run that stopped before this step.
    """
    now = current_parts(spark, root, table).groupBy(*K).agg(
        F.sum("rows").alias("rows"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
    now = now.withColumn("spec_hash", spec.hash(F.col("instrument_id"), F.col("session")))
    logged = latest_partition_log(spark, root, table.name).select(*K, F.struct("rows", "first_ts", "last_ts", "spec_hash").alias("_logged"))
    state = F.struct(F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"), "first_ts", "last_ts",
                     F.coalesce("spec_hash", "_logged.spec_hash").alias("spec_hash"))
    changed = now.join(logged, list(K), "full").where(~state.eqNullSafe(F.col("_logged"))).select(*K, state.alias("state"))
    return append_partition_log(spark, root, table.name, changed.select(*K, "state.rows", "state.first_ts", "state.last_ts"), spec)


def copy_current(spark: SparkSession, root: str, target: str, table: LoadedTable) -> None:
    """Writes what counts of ``table`` into the new store ``target``, as one load with its log.

    Rows of replaced deliveries and of loads that stopped halfway stay behind.  Once readers use the new store, the old one can go.
    """
    files = current_files(spark, root, table)
    rows = read_rows(spark, root, table).drop("load")
    load = files.agg(F.max("load")).first()[0]
    if load is not None:
        write_load(spark, target, table, load, rows, files.drop("load"), new=True)
