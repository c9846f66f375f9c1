"""What changed between successive deliveries of the same trade file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.files import FILE_DATE_PATTERN
from orderflow.operators.canonical import BROADCAST_MAX_FILES
from orderflow.session import stored_copy
from orderflow.sources.tables import TRADE_COLUMNS, bounded_broadcast


def delivered_name(path: Column) -> Column:
    """The path that all deliveries of a file share: no separators in the date, no delivery mark such as ``.r2``."""
    plain_date = F.regexp_replace(path, rf"^(.*/)?([^/]*?){FILE_DATE_PATTERN}", "$1$2$3$4$5")
    return F.regexp_replace(plain_date, r"\.r\d+(?=(\.[^/]*)?$)", "")


def redeliveries(files: DataFrame) -> DataFrame:
    """``file_date``, ``old_path`` and ``new_path`` for every delivery that follows another of the same file.

    ``files`` is a catalog of trade files.  Deliveries follow each other by modified_at, then file_path; a path listed twice counts once.
    """
    listed = files.where(F.col("file_date").isNotNull()).groupBy("file_path", "file_date").agg(F.max("modified_at").alias("modified_at"))
    in_turn = Window.partitionBy("_name").orderBy("modified_at", "file_path")
    return (
        listed.withColumn("_name", delivered_name(F.col("file_path")))
        .select("file_date", F.lag("file_path").over(in_turn).alias("old_path"), F.col("file_path").alias("new_path"))
        .where(F.col("old_path").isNotNull())
    )


def delivery_changes(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per redelivery, how many prints were added, removed, corrected and left unchanged, and the change of total size.

    A print is known by its sequence and may have several rows; repeated rows count once and NULLs are equal.  Rows are matched by grouping
    both deliveries together, so no print is joined with another, and files delivered once drop out at the scan.
    """
    steps = stored_copy(redeliveries(files), "redeliveries")
    side = lambda path, new: steps.select(F.col(path).alias("source_file"), "new_path", F.lit(new).alias("_new"), F.lit(1 - new).alias("_old"))
    sides = bounded_broadcast(side("old_path", 0).union(side("new_path", 1)), BROADCAST_MAX_FILES)
    distinct = rows.join(sides, "source_file").groupBy("new_path", *TRADE_COLUMNS).agg(F.max("_new").alias("_new"), F.max("_old").alias("_old"))
    prints = distinct.groupBy("new_path", "sequence").agg(
        F.max("_new").alias("_new"), F.max("_old").alias("_old"), F.min(F.col("_new") * F.col("_old")).alias("_same"),
        F.sum(F.coalesce("size", F.lit(0)) * (F.col("_new") - F.col("_old"))).alias("_size"),
    )
    kinds = {"added": "_old = 0", "removed": "_new = 0", "corrected": "_new = 1 and _old = 1 and _same = 0", "unchanged": "_same = 1"}
    changes = prints.groupBy("new_path").agg(*(F.count_if(F.expr(rule)).alias(kind) for kind, rule in kinds.items()), F.sum("_size").alias("size_change"))
    counts = [*kinds, "size_change"]
    return steps.join(changes, "new_path", "left").select("file_date", "old_path", "new_path", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts))
