"""Order flow estimated from one-second bars (the proxy source).

Each bar with volume gets a buy share f from where it closes in its range;
buy = round(volume * f) and sell = the rest, rounded per bar before any sum.
A bar with high = low is one price leg carrying both; any other bar is two
legs, the buy at the high and the sell at the low.  Legs and events come
from one pass over the bars (an array of structs, not a union of scans).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.proxy import buy_fraction, split_buy, split_sell
from orderflow.operators.flow import CVD_COLUMNS, FOOTPRINT_COLUMNS

K = ["instrument_id", "session", "date"]


def with_buy_fraction(bars: DataFrame) -> DataFrame:
    """Bars with volume > 0, plus f, buy and sell (NULL when the close is NULL)."""
    f = buy_fraction(F.col("high"), F.col("low"), F.col("close"))
    return (
        bars.where(F.col("volume") > 0)
        .withColumn("f", f)
        .withColumns({"buy": split_buy(F.col("volume"), F.col("f")), "sell": split_sell(F.col("volume"), F.col("f"))})
    )


def _leg(price, buy, sell):
    return F.struct(price.alias("price"), buy.alias("buy"), sell.alias("sell"))


def price_legs(bars: DataFrame) -> DataFrame:
    """One row per price leg: (high, buy, sell) for a doji, else (high, buy, 0) and (low, 0, sell).

    The zero legs are literal zeros, so a two-leg bar without a close still
    contributes 0 to the other side of each leg.
    """
    zero = F.lit(0).cast("long")
    legs = F.when(
        F.col("high") == F.col("low"), F.array(_leg(F.col("high"), F.col("buy"), F.col("sell")))
    ).otherwise(
        F.array(_leg(F.col("high"), F.col("buy"), zero), _leg(F.col("low"), zero, F.col("sell")))
    )
    keep = [c for c in bars.columns if c not in ("price", "buy", "sell")]
    return with_buy_fraction(bars).select(*keep, "f", F.inline(legs))


def footprint_proxy_1m(bars: DataFrame) -> DataFrame:
    """Per K, minute, symbol and leg price: summed estimated buy and sell, and the leg count."""
    legs = price_legs(bars).withColumn("bar_time", F.date_trunc("minute", "ts_event"))
    return legs.groupBy(*K, "bar_time", "symbol", "price").agg(
        F.sum("buy").alias("buy_volume"),
        F.sum("sell").alias("sell_volume"),
        F.count(F.lit(1)).cast("int").alias("trade_count"),
    ).select(*FOOTPRINT_COLUMNS)


def cvd_proxy_1m(bars: DataFrame) -> DataFrame:
    """Per K, minute and symbol: summed estimated buy and sell, delta, and bars with volume."""
    rows = with_buy_fraction(bars).withColumn("bar_time", F.date_trunc("minute", "ts_event"))
    agg = rows.groupBy(*K, "bar_time", "symbol").agg(
        F.sum("buy").alias("buy_volume"),
        F.sum("sell").alias("sell_volume"),
        F.count(F.lit(1)).cast("int").alias("trade_count"),
    )
    return agg.withColumn("delta", F.col("buy_volume") - F.col("sell_volume")).select(*CVD_COLUMNS)


def proxy_events(bars: DataFrame) -> DataFrame:
    """Directional prints estimated from bars: f > 0.5 is B at the high, f < 0.5 is S at the low.

    Size is round(volume * f) for B and round(volume * (1 - f)) for S; bars
    with f = 0.5 or no close give nothing.
    """
    rows = with_buy_fraction(bars).where(F.col("f").isNotNull() & (F.col("f") != 0.5))
    up = F.col("f") > 0.5
    return rows.select(
        *K,
        "ts_event",
        "symbol",
        F.when(up, F.col("high")).otherwise(F.col("low")).alias("price"),
        F.when(up, F.round(F.col("volume") * F.col("f"), 0))
        .otherwise(F.round(F.col("volume") * (1 - F.col("f")), 0))
        .cast("long")
        .alias("size"),
        F.when(up, F.lit("B")).otherwise(F.lit("S")).alias("side"),
    )
