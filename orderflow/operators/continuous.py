"""One continuous price series per instrument, joined from its successive front contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.flow import exclude_spreads
from orderflow.session import stored_copy

CONTINUOUS_COLUMNS = (
    "instrument_id", "session", "date", "bar_time", "symbol", "open", "high", "low", "close", "volume", "adjustment_ticks",
)


def front_contracts(bars: DataFrame, refs: DataFrame) -> DataFrame:
    """The front contract of each instrument and date, with the ticks that align its prices to the last contract.

    The front is the symbol with the most regular-hours volume on the latest
    earlier date that has regular hours, so it is known before the date
    begins; ties go to the smaller symbol.  Where it changes, both contracts'
    last closes of earlier dates give the gap, and every earlier date is moved
    by it.  Dates before the first known front are left out.
    """
    regular, full = F.col("session") == "RTH", F.col("session") == "FULL"
    days = bars.groupBy("instrument_id", "date", "symbol").agg(
        F.sum(F.when(regular, F.coalesce("volume", F.lit(0)))).alias("traded"),
        F.max_by("close", F.when(full & F.col("close").isNotNull(), F.col("bar_time"))).alias("last_close"),
    )
    # One row per instrument, date and symbol; read for the fronts and for the gaps.
    days = stored_copy(days, "contract_days")
    by_date = Window.partitionBy("instrument_id").orderBy("date")
    most_traded = F.min_by("symbol", F.when(F.col("traded").isNotNull(), F.struct(-F.col("traded"), F.col("symbol"))))
    leaders = days.groupBy("instrument_id", "date").agg(most_traded.alias("leader"))
    earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
    fronts = leaders.select("instrument_id", "date", F.last("leader", ignorenulls=True).over(earlier).alias("symbol"))
    fronts = fronts.where(F.col("symbol").isNotNull()).withColumn("_old", F.lag("symbol").over(by_date))

    leg = lambda sign, symbol: F.struct(F.lit(sign).alias("sign"), F.col(symbol).alias("symbol"))
    changes = fronts.where(F.col("symbol") != F.col("_old")).select(
        "instrument_id", F.col("date").alias("_change"), F.inline(F.array(leg(1, "symbol"), leg(-1, "_old")))
    )
    closes = days.where(F.col("last_close").isNotNull())
    legs = changes.join(closes, ["instrument_id", "symbol"]).where(F.col("date") < F.col("_change"))
    legs = legs.groupBy("instrument_id", "_change", "sign").agg(F.max_by("last_close", "date").alias("price"))
    gaps = legs.groupBy("instrument_id", F.col("_change").alias("date")).agg(
        (F.max(F.when(F.col("sign") == 1, F.col("price"))) - F.max(F.when(F.col("sign") == -1, F.col("price")))).alias("gap")
    )
    ticks = F.coalesce(F.round(F.col("gap") / F.col("tick_size")).cast("bigint"), F.lit(0))
    later = by_date.rowsBetween(1, Window.unboundedFollowing)
    return (
        fronts.join(gaps, ["instrument_id", "date"], "left")
        .join(refs.select("instrument_id", "tick_size"), "instrument_id")
        .select("instrument_id", "date", "symbol", "tick_size", F.coalesce(F.sum(ticks).over(later), F.lit(0)).alias("adjustment_ticks"))
    )


def continuous_bars(bars: DataFrame, refs: DataFrame) -> DataFrame:
    """One-minute ``bars`` of each date's front contract, back-adjusted so that a change of contract makes no jump."""
    bars = stored_copy(exclude_spreads(bars), "minute_bars")
    fronts = stored_copy(front_contracts(bars, refs), "front_contracts")
    shift = F.col("adjustment_ticks") * F.col("tick_size")
    rows = bars.join(fronts, ["instrument_id", "date", "symbol"])
    return rows.withColumns({c: F.col(c) + shift for c in ("open", "high", "low", "close")}).select(*CONTINUOUS_COLUMNS)
