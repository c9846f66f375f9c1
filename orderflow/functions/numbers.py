"""Lenient parsing of vendor sheet cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts accepted in the first column of a daily sheet, tried in order.
DAILY_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "yyyy-MM-dd HH:mm:ss")

_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def clean_number(cell: Column) -> Column:
    """DOUBLE from a text cell after trimming; NULL for anything not a finite number.

    ``NaN``, ``#N/A``, empty and padded junk all become NULL; in Spark NaN is
    a value, so it must not survive the cast.
    """
    text = F.trim(cell)
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_daily_date(cell: Column, formats=DAILY_DATE_FORMATS) -> Column:
    """DATE of a trimmed sheet date cell, trying each layout; NULL if none fits."""
    text = F.trim(cell)
    return F.to_date(F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats]))
