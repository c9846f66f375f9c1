"""Whether changes of daily indicators go along with an instrument's returns, at true and at impossible lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lag_scan(prices: DataFrame, series: DataFrame, max_lag: int = 10, min_pairs: int = 3) -> DataFrame:
    """Correlation of each instrument's daily return with each indicator's change ``lag`` trading days earlier.

    ``prices`` has instrument_id, date and close, ``series`` series_id, date
    and value.  Negative lags use changes from after the return: a strong
    correlation there shows what chance or a shared cause can do, not a
    forecast.  A value is known the day after its date, hence known_in_time
    from lag 1 on.  The correlation is NULL under ``min_pairs`` pairs and when
    one side never varies.
    """
    by_date = Window.partitionBy("instrument_id").orderBy("date")
    before = F.lag("close").over(by_date)
    returns = prices.where(F.col("close").isNotNull()).select(
        "instrument_id", "date", F.when(before != 0, F.col("close") / before - 1).alias("_return")
    )
    lags = range(-max_lag, max_lag + 1)
    # The returns around each date lie beside it, so that one join on the date serves all lags.
    around = returns.select("instrument_id", "date", *[F.lead("_return", k).over(by_date).alias(f"_r{k + max_lag}") for k in lags])
    change = F.col("value") - F.lag("value").over(Window.partitionBy("series_id").orderBy("date"))
    changes = series.select("series_id", "date", change.alias("change")).where(F.col("change").isNotNull())

    def figures(k: int):
        r = F.col(f"_r{k + max_lag}")
        c = F.when(r.isNotNull(), F.col("change"))
        varies = (F.min(r) < F.max(r)) & (F.min(c) < F.max(c))
        correlation = F.when((F.count(r) >= min_pairs) & varies, F.try_divide(F.covar_pop(r, c), F.stddev_pop(r) * F.stddev_pop(c)))
        return F.struct(F.lit(k).alias("lag"), F.count(r).alias("n_pairs"), correlation.alias("correlation"))

    found = around.join(changes, "date").groupBy("instrument_id", "series_id").agg(F.array(*map(figures, lags)).alias("_lags"))
    found = found.select("instrument_id", "series_id", F.inline("_lags"))
    names = series.agg(F.collect_set("series_id")).scalar()
    grid = returns.select("instrument_id").distinct().select("instrument_id", F.explode(names).alias("series_id"))
    grid = grid.select("*", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag"))
    return grid.join(found, ["instrument_id", "series_id", "lag"], "left").select(
        "instrument_id", "series_id", "lag", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), "correlation", (F.col("lag") >= 1).alias("known_in_time")
    )
