"""Daily series as normalized features, each row made only from values dated before it."""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("dataset_id", "series_id")


@dataclass(frozen=True)
class Feature:
    """A transform of a series' level and how it is normalized."""

    transform: str
    #: 0 takes the level itself, n its change over n dates of the calendar.
    change_dates: int = 0
    #: Older values count as missing.
    max_age_days: int = 7
    #: Dates of the calendar that mean and deviation are taken over, the row's own included.
    window_dates: int = 252
    min_values: int = 20
    limit: float = 3.0

    @property
    def spec_hash(self) -> str:
        return hashlib.sha256(json.dumps(asdict(self), sort_keys=True).encode()).hexdigest()


LEVEL, CHANGE_5 = Feature("level"), Feature("change_5", change_dates=5)


def one_value_a_date(series: DataFrame) -> DataFrame:
    """The greatest value of each series and date."""
    return series.groupBy(*SERIES, "date").agg(F.max("value").alias("value"))


def feature_rows(values: DataFrame, feature: Feature, wanted: DataFrame) -> DataFrame:
    """``feature`` of the ``wanted`` series (dataset_id, series_id), one row per date on which any series of ``values`` has one.

    ``source_date`` is the date of the value behind the row, ``raw`` the level or change, ``value`` its distance from the recent mean in
    deviations, cut to the feature's limit.  It is NULL without a raw, with too few of them, and where all are equal.
    """
    calendar = values.agg(F.collect_set("date")).scalar()
    rows = wanted.select(*SERIES, F.explode(calendar).alias("date")).join(values, [*SERIES, "date"], "left")
    by_date = Window.partitionBy(*SERIES).orderBy("date")
    latest = F.last(F.when(F.col("value").isNotNull(), F.struct("date", "value")), ignorenulls=True)
    rows = rows.withColumn("_latest", latest.over(by_date.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.withColumn("_latest", F.when(F.datediff("date", "_latest.date") <= feature.max_age_days, F.col("_latest")))
    level = F.col("_latest.value")
    raw = level - F.lag(level, feature.change_dates).over(by_date) if feature.change_dates else level
    rows = rows.select(*SERIES, "date", F.col("_latest.date").alias("source_date"), raw.alias("raw"))
    recent = by_date.rowsBetween(1 - feature.window_dates, Window.currentRow)
    enough = (F.count("raw").over(recent) >= feature.min_values) & (F.min("raw").over(recent) < F.max("raw").over(recent))
    score = F.try_divide(F.col("raw") - F.avg("raw").over(recent), F.stddev_samp("raw").over(recent))
    value = F.when(F.col("raw").isNotNull() & enough, F.greatest(F.lit(-feature.limit), F.least(F.lit(feature.limit), score)))
    return rows.select(*SERIES, "date", F.lit(feature.transform).alias("transform"), "source_date", "raw", value.alias("value"))
