"""Buy-share estimate of a one-second bar from where it closes in its range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def buy_fraction(high: Column, low: Column, close: Column) -> Column:
    """f = (close - low) / (high - low), 0.5 for a bar with high = low, NULL without a close.

    Not clamped: a close outside the range gives f outside [0, 1].
    """
    return (
        F.when(close.isNull(), F.lit(None).cast("double"))
        .when(high == low, F.lit(0.5))
        .otherwise((close - low) / (high - low))
    )


def split_buy(volume: Column, f: Column) -> Column:
    """Estimated buy volume: round(volume * f), halves away from zero."""
    return F.round(volume * f, 0).cast("long")


def split_sell(volume: Column, f: Column) -> Column:
    """Estimated sell volume: the rest of the bar's volume."""
    return volume - split_buy(volume, f)
