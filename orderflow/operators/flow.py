"""Order flow from trades: footprint (volume at price), volume delta and signed events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.sides import event_side

K = ["instrument_id", "session", "date"]

FOOTPRINT_COLUMNS = (
    "instrument_id", "session", "date", "bar_time", "symbol", "price", "buy_volume", "sell_volume", "trade_count",
)
CVD_COLUMNS = (
    "instrument_id", "session", "date", "bar_time", "symbol", "buy_volume", "sell_volume", "delta", "trade_count",
)


def exclude_spreads(df: DataFrame) -> DataFrame:
    """Drop calendar spreads (symbols containing ``-``) and NULL symbols."""
    return df.where(~F.col("symbol").contains("-"))


def aggressor_trades(df: DataFrame) -> DataFrame:
    """Keep trades whose side code is 1 or 2 (an identified aggressor)."""
    return df.where(F.col("side").isin(1, 2))


def _flow_aggregates(buy_code: int):
    if buy_code not in (1, 2):
        raise ValueError("buy_code must be 1 or 2")
    sell_code = 3 - buy_code
    # No otherwise(): a group without buys (or sells) sums to NULL, as the tables define.
    return [
        F.sum(F.when(F.col("side") == buy_code, F.col("size"))).alias("buy_volume"),
        F.sum(F.when(F.col("side") == sell_code, F.col("size"))).alias("sell_volume"),
        F.count(F.lit(1)).cast("int").alias("trade_count"),
    ]


def footprint_1m(trades: DataFrame, buy_code: int = 1) -> DataFrame:
    """Per K, minute, symbol and price: buy size, sell size and trade count.

    Spreads and trades without an aggressor are dropped first.  ``buy_code``
    says which side code is the buy (1 = raw ``A``).
    """
    rows = aggressor_trades(exclude_spreads(trades)).withColumn("bar_time", F.date_trunc("minute", "ts_event"))
    return rows.groupBy(*K, "bar_time", "symbol", "price").agg(*_flow_aggregates(buy_code)).select(
        *FOOTPRINT_COLUMNS
    )


def cvd_1m(trades: DataFrame, buy_code: int = 1) -> DataFrame:
    """Per K, minute and symbol: buy size, sell size, delta = buy - sell, trade count.

    Delta is NULL when either side had no trade in the minute.
    """
    rows = aggressor_trades(exclude_spreads(trades)).withColumn("bar_time", F.date_trunc("minute", "ts_event"))
    agg = rows.groupBy(*K, "bar_time", "symbol").agg(*_flow_aggregates(buy_code))
    return agg.withColumn("delta", F.col("buy_volume") - F.col("sell_volume")).select(*CVD_COLUMNS)


def trade_events(trades: DataFrame) -> DataFrame:
    """Canonical trades as signed events (2 -> B, 1 -> S, else N), spreads dropped."""
    return exclude_spreads(trades).select(
        *K, "ts_event", "symbol", "price", "size", event_side(F.col("side")).alias("side")
    )
