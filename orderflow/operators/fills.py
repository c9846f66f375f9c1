"""How orders would have been filled by taking a fixed share of the traded volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import stored_copy
from orderflow.sources.tables import bounded_broadcast

_DAY = ("instrument_id", "date", "symbol")
#: Contract days whose last minute is broadcast; a row is under 100 bytes.
_BROADCAST_MAX_DAYS = 200_000


def _while_working(prints: DataFrame, volume: int) -> DataFrame:
    """``prints`` of each contract's day up to the end of the minute in which its first ``volume`` contracts have traded.

    Only these need an order in time, so what one task sorts is bounded by the orders, not by how much a contract trades in a day.
    """
    minute = F.date_trunc("minute", "ts_event")
    minutes = prints.groupBy(*_DAY, minute.alias("_minute")).agg(F.sum("size").alias("_volume"))
    earlier = Window.partitionBy(*_DAY).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    open_ = minutes.withColumn("_before", F.coalesce(F.sum("_volume").over(earlier), F.lit(0))).where(F.col("_before") < volume)
    last = stored_copy(open_.groupBy(*_DAY).agg(F.max("_minute").alias("_last")), "last_minutes")
    return prints.join(bounded_broadcast(last, _BROADCAST_MAX_DAYS), list(_DAY)).where(minute <= F.col("_last")).drop("_last")


def replay_orders(trades: DataFrame, refs: DataFrame, order_sizes: Sequence[int], one_in: int = 10) -> DataFrame:
    """Fills of orders that start at each contract's first print of the day and take one in ``one_in`` contracts traded.

    Every size is worked on its own.  After prints of total size V an order holds min(order_size, floor(V / one_in)); what a print adds is
    filled at its price.  ``slippage_ticks`` sums over the filled contracts the distance to the first print's price in whole ticks.
    Spreads and prints without a positive size are left out; repeated prints count each time.
    """
    prints = trades.where("size > 0 and not contains(symbol, '-')").select(*_DAY, "ts_event", "sequence", "price", "size")
    so_far = Window.partitionBy(*_DAY).orderBy("ts_event", "sequence", "price", "size").rowsBetween(Window.unboundedPreceding, 0)
    worked = _while_working(prints, one_in * max(order_sizes)).join(refs.select("instrument_id", "tick_size"), "instrument_id").select(
        "*", F.sum("size").over(so_far).alias("_traded"), F.first("price").over(so_far).alias("arrival_price")
    )
    ticks = F.round((F.col("price") - F.col("arrival_price")) / F.col("tick_size")).cast("bigint")

    def outcome(order_size: int):
        holds = lambda traded: F.least(F.lit(order_size).cast("bigint"), F.floor(traded / one_in))
        held = holds(F.col("_traded"))
        filled = held - holds(F.col("_traded") - F.col("size"))
        return F.struct(
            F.lit(order_size).cast("bigint").alias("order_size"), F.sum(filled).alias("filled"),
            F.try_divide(F.sum(filled * F.col("price")), F.sum(filled)).alias("avg_price"), F.sum(filled * ticks).alias("slippage_ticks"),
            F.min(F.when(held == order_size, F.col("ts_event"))).alias("done_at"),
        )

    found = worked.groupBy(*_DAY, "arrival_price").agg(F.array(*map(outcome, order_sizes)).alias("_orders"))
    return found.select(*_DAY, "arrival_price", F.inline("_orders")).select(
        *_DAY, "order_size", "arrival_price", "filled", "avg_price", "slippage_ticks", "done_at"
    )
