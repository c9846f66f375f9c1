"""Reading input tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns each delivered table must carry; extra columns are dropped.
TRADE_COLUMNS = ("ts_event", "ts_recv", "symbol", "price", "size", "side", "sequence", "flags")
BAR_COLUMNS = ("ts_event", "symbol", "open", "high", "low", "close", "volume")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame (schema from the files)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, required, what: str) -> None:
    """Fail when a required column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing required columns {missing}")


def nonempty_or_fail(df: DataFrame, message: str) -> DataFrame:
    """Return ``df`` unchanged, or fail when it has no row (reads one row at most)."""
    if df.limit(1).count() == 0:
        raise ValueError(message)
    return df


def small_rows(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a settings table that must stay small; fail past ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows; not a settings table")
    return rows


def with_source_date(df: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Add ``file_date`` parsed from the name of the file each row came from."""
    from orderflow.functions.files import file_date_from_name

    return df.withColumn("file_date", file_date_from_name(F.col(source_col)))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` for a shuffled join.

    Meant for settings and listing tables, where the count is cheap.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
