"""Session tagging (FULL and regular trading hours) and the session split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.sessions import in_regular_hours, regular_hours_on_clock, seconds_of_day, wall_clock
from orderflow.functions.time import utc_date

# Regular trading hours of the trade tape: New York clock, Monday to Friday.
RTH_TZ = "America/New_York"
RTH_START = "09:30"
RTH_END = "16:00"

SESSIONS = ("FULL", "RTH")


def tag_trade_sessions(df: DataFrame, tz=RTH_TZ, start=RTH_START, end=RTH_END) -> DataFrame:
    """Trades: ``date`` = UTC date of ts_event, ``is_rth`` on the New York clock."""
    ts = F.col("ts_event")
    return df.withColumns({"date": utc_date(ts), "is_rth": in_regular_hours(ts, tz, start, end)})


def tag_bar_sessions(df: DataFrame, zones=None) -> DataFrame:
    """Bars: ``date`` = local date in the instrument's zone, ``is_rth`` from its hours.

    Expects the instrument settings columns rth_tz, rth_start and rth_end
    (see ``assign_instrument``), or rth_start_s and rth_end_s in seconds
    after midnight.  ``zones`` lists the zone names rth_tz can hold, so each
    zone is resolved once rather than per row (see ``wall_clock``).
    """
    local = wall_clock(F.col("ts_event"), F.col("rth_tz"), zones)
    start = F.col("rth_start_s") if "rth_start_s" in df.columns else seconds_of_day(F.col("rth_start"))
    end = F.col("rth_end_s") if "rth_end_s" in df.columns else seconds_of_day(F.col("rth_end"))
    return df.withColumn("_local", local).withColumns(
        {"date": F.to_date("_local"), "is_rth": regular_hours_on_clock(F.col("_local"), start, end)}
    ).drop("_local")


def split_sessions(df: DataFrame, only_session: str | None = None) -> DataFrame:
    """Every row as FULL, and regular-hours rows again as RTH, in one pass over the input.

    ``only_session`` keeps one of the two.
    """
    if only_session is not None and only_session not in SESSIONS:
        raise ValueError(f"unknown session {only_session!r}")
    sessions = F.when(F.col("is_rth"), F.array(F.lit("FULL"), F.lit("RTH"))).otherwise(F.array(F.lit("FULL")))
    out = df.withColumn("session", F.explode(sessions))
    if only_session is not None:
        out = out.where(F.col("session") == only_session)
    return out
