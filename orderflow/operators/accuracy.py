"""How well volume delta estimated from bars matches the delta from trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delta_accuracy(real: DataFrame, proxy: DataFrame) -> DataFrame:
    """Per instrument and session: minutes with trades, those also estimated, and how the two deltas agree.

    Minutes match on bar_time and symbol; the partition dates differ in zone.  A side without trades counts as 0, and estimates without a
    delta are left out.  The correlation is NULL with fewer than three matches or when one of the deltas never changes.
    """
    keys = ["instrument_id", "session", "bar_time", "symbol"]
    measured = real.select(*keys, (F.coalesce("buy_volume", F.lit(0)) - F.coalesce("sell_volume", F.lit(0))).alias("real"))
    both = measured.join(proxy.where("delta IS NOT NULL").select(*keys, F.col("delta").alias("proxy")), keys, "left")
    matched = F.when(F.col("proxy").isNotNull(), F.col("real"))
    varies = (F.count("proxy") >= 3) & (F.min("proxy") < F.max("proxy")) & (F.min(matched) < F.max(matched))
    return both.groupBy("instrument_id", "session").agg(
        F.count(F.lit(1)).alias("n_real"),
        F.count("proxy").alias("n_matched"),
        F.avg((F.signum(matched) == F.signum("proxy")).cast("int")).alias("same_sign"),
        F.avg(F.abs(matched - F.col("proxy"))).alias("mean_abs_error"),
        F.when(varies, F.corr(matched.cast("double"), F.col("proxy").cast("double"))).alias("correlation"),
    ).where("n_matched > 0")
