"""Which instrument a contract symbol belongs to: the root it starts with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.sources.tables import small_rows

# Settings tables larger than this are joined with a shuffle instead of a broadcast.
BROADCAST_MAX_INSTRUMENTS = 100_000

SETTING_COLUMNS = (
    "rth_tz", "rth_start", "rth_end", "rth_start_s", "rth_end_s", "tick_size", "min_size_real", "min_size_proxy",
)


def assign_instrument(df: DataFrame, refs: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Add ``instrument_id`` and the instrument's settings; NULL when no root matches.

    The longest matching root wins.  Each distinct root length becomes one
    equi-join on the symbol's prefix of that length, so the match is a hash
    join, never a nested loop.  The settings table is broadcast when its row
    count is within ``BROADCAST_MAX_INSTRUMENTS`` and shuffled otherwise.
    """
    # One small job: the settings rows per root length give both the lengths and the row count.
    per_length = small_rows(refs.groupBy(F.length("symbol_root").alias("n")).count(), 1000, "root lengths")
    lengths = sorted((r["n"] for r in per_length if r["n"] is not None), reverse=True)
    n_refs = sum(r["count"] for r in per_length)
    settings = [c for c in SETTING_COLUMNS if c in refs.columns]
    out = df
    ids, per_setting = [], {c: [] for c in settings}
    for length in lengths:
        tag = f"_L{length}"
        side = refs.where(F.length("symbol_root") == length).select(
            F.col("symbol_root").alias(f"_root{tag}"),
            F.col("instrument_id").alias(f"_iid{tag}"),
            *[F.col(c).alias(f"_{c}{tag}") for c in settings],
        )
        if n_refs <= BROADCAST_MAX_INSTRUMENTS:
            side = F.broadcast(side)
        out = out.join(side, F.substring(F.col(symbol_col), 1, length) == F.col(f"_root{tag}"), "left")
        ids.append(F.col(f"_iid{tag}"))
        for c in settings:
            per_setting[c].append(F.col(f"_{c}{tag}"))
    chosen = {"instrument_id": F.coalesce(*ids) if ids else F.lit(None).cast("string")}
    for c in settings:
        chosen[c] = F.coalesce(*per_setting[c])
    out = out.withColumns(chosen)
    helper = [c for c in out.columns if c.startswith("_") and c[-1].isdigit() and "_L" in c]
    return out.drop(*helper)
