"""Blending measured and estimated one-minute tables by UTC date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.time import utc_date

DAY = ("instrument_id", "session", "date")
MODES = ("real_only", "proxy_only", "real_then_proxy", "proxy_then_real", "both")


def blend_metrics(real: DataFrame, proxy: DataFrame, mode: str = "real_then_proxy", covered: DataFrame | None = None) -> DataFrame:
    """Rows from trades where a UTC day has any, else the estimate from bars.

    ``date`` is reset to the UTC date of bar_time on every row, since real
    tables are partitioned by UTC date and proxy tables by New York date.
    ``proxy_then_real`` gives the same rows as ``real_then_proxy``; ``both``
    is a plain union.  ``covered`` lists the (instrument_id, session, date) that
    have real rows, where a log knows them.  Otherwise one pass over both
    tables, dealt out by these keys, finds them.
    """
    if mode not in MODES:
        raise ValueError(f"unknown source mode {mode!r}")
    columns = real.columns
    real = real.withColumn("date", utc_date(F.col("bar_time")))
    proxy = proxy.withColumn("date", utc_date(F.col("bar_time"))).select(*columns)
    if mode == "real_only":
        return real
    if mode == "proxy_only":
        return proxy
    if mode == "both":
        return real.unionByName(proxy)
    if covered is not None:
        return real.unionByName(proxy.join(covered.select(*DAY), list(DAY), "left_anti"))
    both = real.withColumn("_real", F.lit(True)).unionByName(proxy.withColumn("_real", F.lit(False)))
    any_real = F.max("_real").over(Window.partitionBy(*DAY))
    return both.withColumn("_any_real", any_real).where(F.col("_real") | ~F.col("_any_real")).drop("_real", "_any_real")
