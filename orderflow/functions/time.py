"""Time bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_start(ts: Column, interval_seconds: int, offset_seconds: int = 0) -> Column:
    """Start of the fixed window holding ``ts``; windows align to the UTC epoch plus offset.

    Integer arithmetic on epoch microseconds, which stays inside whole-stage
    code generation (unlike ``window``, which builds a struct and a filter).
    """
    if interval_seconds <= 0:
        raise ValueError("interval must be positive")
    width = F.lit(interval_seconds * 1_000_000).cast("long")
    shift = F.lit(offset_seconds * 1_000_000).cast("long")
    micros = F.unix_micros(ts) - shift
    return F.timestamp_micros(micros - F.pmod(micros, width) + shift)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(F.from_utc_timestamp(ts, F.lit("UTC")))
