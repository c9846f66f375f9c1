"""The partitioned Parquet store: table writes, the partitions log and the coverage manifest.

Layout under one store root::

    <root>/<table>/instrument_id=../session=../date=../part-*.parquet
    <root>/_log/partitions/..   one row per written partition and run
    <root>/_log/coverage/..     coverage records (the manifest), append only

Plain Parquet has no transactions, so data is always written first and the
logs last; a failed run leaves at worst data without its log entry, which the
next run rebuilds.  One writer per table is assumed.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.session import materialize
from orderflow.sources.logs import append_log, read_log, run_name, shorten_log

K = ("instrument_id", "session", "date")

PARTITION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("instrument_id", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("part_date", T.DateType()),
        T.StructField("spec_hash", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("first_ts", T.TimestampType()),
        T.StructField("last_ts", T.TimestampType()),
    ]
)

COVERAGE_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("derived_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("spec_hash", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("coverage_start", T.TimestampType()),
        T.StructField("coverage_end", T.TimestampType()),
        T.StructField("parquet_path", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("spec_json", T.StringType()),
    ]
)


def spec_text(*fields) -> str:
    """The spec fields joined by ``|``; list fields are joined by commas first."""
    parts = [",".join(map(str, f)) if isinstance(f, (list, tuple)) else str(f) for f in fields]
    return "|".join(parts)


def spec_hash(*fields) -> str:
    """Lower-case hex SHA-256 of ``spec_text(*fields)`` in UTF-8."""
    return hashlib.sha256(spec_text(*fields).encode("utf-8")).hexdigest()


@dataclass(frozen=True)
class TableSpec:
    """What decides a stored table's rows; its hash marks partitions built under it.

    The spec text is ``derived id | source id | instrument | fields... | version``
    (lists joined by commas), with ids formed as ``<table>_<instrument>`` and
    ``<source>_<instrument>`` in lower case.  Fields may name the session with
    the placeholder ``{session}`` when the spec differs per session.
    """

    table: str
    source: str
    fields: tuple = ()
    version: str = "v1"
    derived_prefix: str | None = None

    def derived_id(self, instrument: Column) -> Column:
        return F.concat(F.lit((self.derived_prefix or self.table) + "_"), F.lower(instrument))

    def source_id(self, instrument: Column) -> Column:
        return F.concat(F.lit(self.source + "_"), F.lower(instrument))

    def _field(self, value, session: Column) -> Column:
        text = ",".join(map(str, value)) if isinstance(value, (list, tuple)) else str(value)
        if "{session}" in text:
            head, tail = text.split("{session}", 1)
            return F.concat(F.lit(head), session, F.lit(tail))
        return F.lit(text)

    def text(self, instrument: Column, session: Column) -> Column:
        return F.concat_ws(
            "|",
            self.derived_id(instrument),
            self.source_id(instrument),
            instrument,
            *[self._field(v, session) for v in self.fields],
            F.lit(self.version),
        )

    def hash(self, instrument: Column, session: Column) -> Column:
        return F.sha2(self.text(instrument, session), 256)

    def json(self, instrument: Column, session: Column) -> Column:
        return F.to_json(
            F.struct(
                F.lit(self.table).alias("table"),
                self.source_id(instrument).alias("source"),
                instrument.alias("instrument_id"),
                session.alias("session"),
                F.array(*[self._field(v, session) for v in self.fields]).alias("fields"),
                F.lit(self.version).alias("version"),
            )
        )


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def writer_tasks(spark: SparkSession) -> int:
    """Number of write tasks: the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(folder)


def write_partitioned(
    df: DataFrame,
    path: str,
    sort_cols,
    partition_cols=K,
    one_file_per_partition: bool = True,
    new_partitions: bool = False,
) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_cols``, replacing only those partitions.

    With ``one_file_per_partition`` rows are hashed by partition over an
    explicit task count, so each partition becomes one sorted file (right for
    the one-minute tables, whose partitions are small; left to adaptive
    coalescing, a small output would collapse into one task writing every
    partition file in turn).  Otherwise the rows are rebalanced on the
    partition columns: hashed by partition, with adaptive execution splitting
    a partition past the advisory size (a heavy day) over several tasks and
    files and merging small ones.  Unlike range partitioning, this needs no
    sampling pass, which would compute the whole input a second time.

    Replacing partitions costs a few file operations for each, one after the
    other on the driver.  They are spared when the table does not exist yet,
    or when the caller knows that it has none of these ``new_partitions``.
    """
    parts = [F.col(c) for c in partition_cols]
    if one_file_per_partition:
        laid_out = df.repartition(writer_tasks(df.sparkSession), *parts)
    else:
        laid_out = df.hint("rebalance", *partition_cols)
    (
        laid_out.sortWithinPartitions(*partition_cols, *sort_cols)
        .write.mode("append" if new_partitions or not path_exists(df.sparkSession, path) else "overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_store_table(spark: SparkSession, root: str, table: str, schema: T.StructType | str | None = None):
    """A stored table, or an empty frame of ``schema`` when nothing was written yet; a table that can't be read is an error."""
    path = table_path(root, table)
    reader = spark.read.option("basePath", path)
    try:
        return (reader if schema is None else reader.schema(schema)).parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_partitions(rows: DataFrame, instrument_id: str, session: str, start_date, end_date) -> DataFrame:
    """Stored ``rows`` of one instrument and session over an inclusive date range; pruned on the partition columns."""
    return rows.where(
        (F.col("instrument_id") == instrument_id)
        & (F.col("session") == session)
        & F.col("date").between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date"))
    )


def partition_log(spark: SparkSession, root: str) -> DataFrame:
    """Entries of written partitions, of each at least the last one."""
    return read_log(spark, root, "partitions", PARTITION_LOG_SCHEMA)


def latest_partition_log(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The last log entry of each partition of ``table``, with its ``date``."""
    log = partition_log(spark, root).where(F.col("table_name") == table)
    return _latest_entries(log).withColumnRenamed("part_date", "date")


def _latest_entries(log: DataFrame) -> DataFrame:
    latest = Window.partitionBy("table_name", "instrument_id", "session", "part_date").orderBy(F.desc("written_at"))
    return log.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r")


def stored_partitions(spark: SparkSession, root: str, table: str, spec: TableSpec | None = None):
    """Distinct (instrument_id, session, date) already written for ``table``.

    The latest log entry of each partition decides; with ``spec`` a partition
    built under another spec hash does not count as stored, so it is rebuilt.
    """
    log = latest_partition_log(spark, root, table)
    if spec is not None:
        log = log.where(F.col("spec_hash") == spec.hash(F.col("instrument_id"), F.col("session")))
    return log.select(*K)


def record_partitions(
    spark: SparkSession,
    root: str,
    table: str,
    written: DataFrame,
    time_col: str,
    spec: TableSpec,
    attempted: DataFrame | None = None,
) -> None:
    """Append per-partition row counts and time ranges of what was just written.

    ``written`` is the table read back restricted to this run's partitions,
    so the statistics cost one column of the new data, never the whole
    table.  ``attempted`` partitions without rows are logged with 0 rows, so
    an empty day is not rebuilt on every run.
    """
    stats = written.groupBy(*K).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(time_col).alias("first_ts"),
        F.max(time_col).alias("last_ts"),
    )
    if attempted is not None:
        empty = attempted.select(*K).distinct().join(stats.select(*K), list(K), "left_anti")
        stats = stats.unionByName(
            empty.select(
                *K,
                F.lit(0).cast("long").alias("rows"),
                F.lit(None).cast("timestamp").alias("first_ts"),
                F.lit(None).cast("timestamp").alias("last_ts"),
            )
        )
    append_partition_log(spark, root, table, stats, spec)


def append_partition_log(spark: SparkSession, root: str, table: str, stats: DataFrame, spec: TableSpec) -> bool:
    """Appends ``stats`` (partition, rows, first_ts, last_ts) to the partitions log; tells whether there were any."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    stats = materialize(stats)
    if stats.isEmpty():
        return False
    out = stats.select(
        F.lit(table).alias("table_name"),
        "instrument_id",
        "session",
        F.col("date").alias("part_date"),
        spec.hash(F.col("instrument_id"), F.col("session")).alias("spec_hash"),
        F.lit(now).cast("timestamp").alias("written_at"),
        "rows",
        "first_ts",
        "last_ts",
    )
    append_log(root, "partitions", run_name(), out)
    shorten_log(spark, root, "partitions", PARTITION_LOG_SCHEMA, _latest_entries)
    return True


def table_coverage(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Whole-table coverage per (instrument_id, session) from the partitions log.

    Uses the latest entry of each partition, so replaced partitions count
    once and the stored data itself is not rescanned.
    """
    log = latest_partition_log(spark, root, table).where(F.col("rows") > 0)
    return log.groupBy("instrument_id", "session").agg(
        F.min("first_ts").alias("coverage_start"),
        F.max("last_ts").alias("coverage_end"),
        F.sum("rows").alias("row_count"),
    )


def coverage_records(spark: SparkSession, root: str, table: str, spec: TableSpec, coverage=None) -> DataFrame:
    """Manifest records for an instrument table: one per (instrument, session), whole-table coverage."""
    if coverage is None:
        coverage = table_coverage(spark, root, table)
    base = table_path(root, table)
    inst, sess = F.col("instrument_id"), F.col("session")
    return coverage.select(
        spec.derived_id(inst).alias("derived_id"),
        spec.hash(inst, sess).alias("spec_hash"),
        "session",
        "coverage_start",
        "coverage_end",
        F.concat(F.lit(base + "/instrument_id="), inst, F.lit("/session="), sess).alias("parquet_path"),
        spec.json(inst, sess).alias("spec_json"),
        "instrument_id",
    )


def append_manifest(spark: SparkSession, root: str, table: str, records: DataFrame) -> DataFrame:
    """Append coverage records (written after the data and the partitions log) and return them.

    ``records`` has derived_id, spec_hash, session, coverage_start,
    coverage_end, parquet_path and spec_json; created_at is now (UTC) and
    ``log_id`` is unique: creation time in microseconds x 1000 plus the
    record's position among the handful written together.
    """
    now = datetime.now(timezone.utc)
    stamp = F.lit(now.replace(tzinfo=None)).cast("timestamp")
    first_id = int(now.timestamp() * 1_000_000) * 1000
    order = Window.orderBy("derived_id", "session")
    out = records.select(
        (F.lit(first_id).cast("long") + F.row_number().over(order)).alias("log_id"),
        "derived_id",
        F.lit(table).alias("table_name"),
        "spec_hash",
        "session",
        F.col("coverage_start").cast("timestamp").alias("coverage_start"),
        F.col("coverage_end").cast("timestamp").alias("coverage_end"),
        "parquet_path",
        stamp.alias("created_at"),
        "spec_json",
    )
    append_log(root, "coverage", run_name(), out)
    shorten_log(spark, root, "coverage", COVERAGE_SCHEMA, lambda records: records)
    return manifest(spark, root).where((F.col("table_name") == table) & (F.col("created_at") == stamp))


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """All coverage records ever appended to this store."""
    return read_log(spark, root, "coverage", COVERAGE_SCHEMA)
