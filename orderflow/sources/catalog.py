"""The listing of delivered raw files, and which of them an ingest loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.files import file_date_from_name
from orderflow.sources.tables import nonempty_or_fail

CATALOG_COLUMNS = ("file_path", "dataset_kind", "file_date", "file_bytes", "modified_at")


def raw_file_catalog(listing: DataFrame, check_nonempty: bool = True) -> DataFrame:
    """Non-empty delivered files with ``file_date`` parsed from the name (NULL if undated).

    ``listing`` has file_path, dataset_kind, file_bytes, modified_at: a table
    of the vendor drop, or ``list_files`` over a folder.  An empty catalog is
    an error.
    """
    out = listing.where(F.col("file_bytes") > 0).select(
        "file_path",
        "dataset_kind",
        file_date_from_name(F.col("file_path")).alias("file_date"),
        F.col("file_bytes").cast("long").alias("file_bytes"),
        "modified_at",
    )
    if check_nonempty:
        nonempty_or_fail(out, "no delivered files to catalog")
    return out


def list_files(spark: SparkSession, pattern: str, dataset_kind: str) -> DataFrame:
    """A listing of files matching a glob, read by Spark's file index (no content loaded).

    Zero-byte files are not listed by the binary file source, which matches
    the catalog's rule of skipping empty files.
    """
    files = (
        spark.read.format("binaryFile")
        .load(pattern)
        .select(
            F.col("path").alias("file_path"),
            F.lit(dataset_kind).alias("dataset_kind"),
            F.col("length").alias("file_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )
    return files


def latest_per_date(catalog: DataFrame, dataset_kind: str) -> DataFrame:
    """One file per file date: the latest by modified_at, then file_path.

    A re-delivered day therefore replaces the first delivery; undated files
    are not loadable and are left out.  Partial top-1 per date keeps the
    window small (Spark evaluates the rank filter before the shuffle).
    """
    rank = Window.partitionBy("file_date").orderBy(F.desc("modified_at"), F.desc("file_path"))
    return (
        catalog.where((F.col("dataset_kind") == dataset_kind) & F.col("file_date").isNotNull())
        .withColumn("_rank", F.row_number().over(rank))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def latest_files(catalog: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` files per dataset kind in ingest order, ranked from 1 at the earliest.

    Ingest order is (file_date, modified_at, file_path) ascending with undated
    files first.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    newest_first = Window.partitionBy("dataset_kind").orderBy(
        F.desc_nulls_last("file_date"), F.desc("modified_at"), F.desc("file_path")
    )
    kept = catalog.withColumn("_from_end", F.row_number().over(newest_first)).where(
        F.col("_from_end") <= n
    )
    per_kind = Window.partitionBy("dataset_kind")
    return kept.select(
        "dataset_kind",
        (F.count(F.lit(1)).over(per_kind) - F.col("_from_end") + 1).cast("int").alias("rank"),
        "file_path",
        "file_date",
        "modified_at",
    )
