"""Exact places in a global order, without passing all rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import stored_copy


def with_places(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within ``group`` in ascending ``order``, and ``n``, the size of the group.

    Rows are dealt out by range and sorted there, so a large group spreads over many tasks.  Counts for each task and group then turn local
    places into global ones.  ``group`` must not be null; rows equal in all of ``order`` take neighbouring places in any order.
    """
    laid_out = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    stored = stored_copy(laid_out.withColumn("_at", F.monotonically_increasing_id()), "places").withColumn("_task", F.shiftright("_at", 33))
    whole = Window.partitionBy(group)
    runs = stored.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows")).select(
        group, "_task", "_first", F.sum("_rows").over(whole).alias("n"),
        F.coalesce(F.sum("_rows").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    placed = stored.join(runs, [group, "_task"])
    return placed.select(*rows.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias("place"), "n")
