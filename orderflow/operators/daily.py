"""Daily indicator series: the wide table and the vendor sheets, as long rows.

Long rows are (dataset_id, date, series_id, value, year).  Series ids of the
wide table are its column names; sheet series are ``prefix|field`` where the
prefix is the sheet name (``prefix_mode='sheet_name'``) or the header of the
sheet's first data column (``'first_data_col'``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.numbers import clean_number, parse_daily_date
from orderflow.sources.tables import nonempty_or_fail, small_rows

LONG_COLUMNS = ("dataset_id", "date", "series_id", "value", "year")

# Field names by the number of data columns in a sheet.
SHEET_FIELDS = {1: ("last",), 4: ("open", "high", "low", "close"), 5: ("open", "high", "low", "close", "volume")}

CELL_COLUMNS = ("c1", "c2", "c3", "c4", "c5")

# Sheets beyond this count are joined to their cells with a shuffle instead of a broadcast.
BROADCAST_MAX_SHEETS = 100_000


def daily_unpivot(wide: DataFrame, series, date_col: str = "obs_date", dataset_id: str = "daily_wide") -> DataFrame:
    """Wide (date, one column per series) to long rows, dropping NULL and NaN values.

    A listed series missing from the table, or no rows left, is an error.
    """
    series = list(series)
    missing = [c for c in [date_col, *series] if c not in wide.columns]
    if missing:
        raise ValueError(f"daily table: missing columns {missing}")
    long = wide.select(
        F.col(date_col).cast("date").alias("date"),
        *[F.col(c).cast("double").alias(c) for c in series],
    ).unpivot("date", series, "series_id", "value")
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    out = long.select(
        F.lit(dataset_id).alias("dataset_id"), "date", "series_id", "value", F.year("date").alias("year")
    )
    return nonempty_or_fail(out, "daily table: no values left")


def sheet_layouts(cells: DataFrame) -> DataFrame:
    """Per sheet: the number of data columns (non-NULL header cells after the first) and the first header."""
    header = cells.where(F.col("row_no") == 0)
    n_cols = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in CELL_COLUMNS)
    return header.select("sheet_name", n_cols.alias("n_cols"), F.col("c1").alias("first_header"))


def check_layouts(layouts: DataFrame) -> None:
    """Fail when a sheet has a column count other than 1, 4 or 5."""
    bad = layouts.where(~F.col("n_cols").isin(*SHEET_FIELDS))
    rows = small_rows(bad.select("sheet_name", "n_cols"), BROADCAST_MAX_SHEETS, "sheets")
    if rows:
        listing = ", ".join(f"{r.sheet_name} ({r.n_cols} columns)" for r in rows)
        raise ValueError(f"unsupported column count in sheets: {listing}")


def rejected_sheets(cells: DataFrame) -> DataFrame:
    """Sheets that can't be loaded, with the ``reason``: an unsupported number of data columns, or no dated value."""
    layouts = sheet_layouts(cells)
    values = F.slice(F.array(*[clean_number(F.col(c)) for c in CELL_COLUMNS]), F.lit(1), F.col("n_cols"))
    dated = cells.where((F.col("row_no") > 0) & parse_daily_date(F.col("c0")).isNotNull()).join(layouts, "sheet_name")
    filled = dated.where(F.exists(values, lambda v: v.isNotNull())).select("sheet_name", F.lit(True).alias("filled")).distinct()
    reason = F.when(~F.col("n_cols").isin(*SHEET_FIELDS), F.concat(F.col("n_cols").cast("string"), F.lit(" data columns")))
    reason = reason.when(F.col("filled").isNull(), "no dated values")
    return layouts.join(filled, "sheet_name", "left").select("sheet_name", reason.alias("reason")).where("reason IS NOT NULL")


def sheets_to_long(
    cells: DataFrame,
    prefix_mode: str = "sheet_name",
    dataset_id: str = "daily_sheets",
    sheets=None,
    exclude_sheets=(),
) -> DataFrame:
    """Clean and stack vendor sheets given cell by cell (sheet_name, row_no, c0..c5).

    Per sheet: row 0 is the header; c0 is the date.  Rows whose trimmed c0 is
    ``DATES`` or does not parse as a date are dropped, the time of day is cut,
    non-numeric cells become NULL and rows with no value left are dropped.
    An unsupported column count, or a sheet with no rows left, fails the job.
    Repeated rows are kept.
    """
    if prefix_mode not in ("sheet_name", "first_data_col"):
        raise ValueError(f"unknown prefix_mode {prefix_mode!r}")
    if sheets is not None:
        cells = cells.where(F.col("sheet_name").isin(*sheets))
    if exclude_sheets:
        cells = cells.where(~F.col("sheet_name").isin(*exclude_sheets))
    layouts = sheet_layouts(cells)
    check_layouts(layouts)
    if layouts.limit(BROADCAST_MAX_SHEETS + 1).count() <= BROADCAST_MAX_SHEETS:
        layouts = F.broadcast(layouts)
    body = cells.where(F.col("row_no") > 0).where(F.trim(F.col("c0")) != "DATES")
    body = body.withColumn("date", parse_daily_date(F.col("c0"))).where(F.col("date").isNotNull())
    rows = body.join(layouts, "sheet_name", "inner")
    prefix = F.col("sheet_name") if prefix_mode == "sheet_name" else F.col("first_header")

    def field_values(n: int):
        return F.array(
            *[
                F.struct(F.lit(name).alias("field"), clean_number(F.col(cell)).alias("value"))
                for name, cell in zip(SHEET_FIELDS[n], CELL_COLUMNS)
            ]
        )

    values = F.when(F.col("n_cols") == 1, field_values(1))
    values = values.when(F.col("n_cols") == 4, field_values(4)).otherwise(field_values(5))
    long = rows.select("sheet_name", "date", prefix.alias("_prefix"), F.inline(values)).where(
        F.col("value").isNotNull()
    )
    per_sheet = long.groupBy("sheet_name").count()
    empty = layouts.join(per_sheet, "sheet_name", "left_anti").select("sheet_name")
    empty_rows = small_rows(empty, BROADCAST_MAX_SHEETS, "sheets")
    if empty_rows:
        raise ValueError("no usable rows in sheets: " + ", ".join(r.sheet_name for r in empty_rows))
    return long.select(
        F.lit(dataset_id).alias("dataset_id"),
        "date",
        F.concat_ws("|", "_prefix", "field").alias("series_id"),
        "value",
        F.year("date").alias("year"),
    )


def missing_series(spark, long: DataFrame, required) -> DataFrame:
    """Required series ids absent from ``long``; exact match, case and spaces count."""
    wanted = spark.createDataFrame([(s,) for s in dict.fromkeys(required)], "series_id string")
    present = long.select("series_id").distinct()
    return wanted.join(present, "series_id", "left_anti")


def require_series(spark, long: DataFrame, required) -> None:
    """Fail, before anything is written, when a required series id is absent."""
    if not required:
        return
    absent = [r.series_id for r in small_rows(missing_series(spark, long, required), 100_000, "series")]
    if absent:
        raise ValueError(f"required series missing: {sorted(absent)}")


def series_summary(long: DataFrame) -> DataFrame:
    """Per dataset: rows, distinct series and first and last date."""
    return long.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("series_id").alias("n_series"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def top_series(long: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` series with the most rows; ties by series_id ascending; rank from 1."""
    if n <= 0:
        raise ValueError("n must be positive")
    counts = long.groupBy("series_id").agg(F.count(F.lit(1)).alias("rows"))
    # Distributed top-n (each task keeps its n best), then ranks over at most n rows.
    best = counts.orderBy(F.desc("rows"), F.asc("series_id")).limit(n)
    order = Window.orderBy(F.desc("rows"), F.asc("series_id"))
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "series_id", "rows")


def daily_ohlc(long: DataFrame, mapping: DataFrame) -> DataFrame:
    """Daily OHLCV per instrument from ``prefix|field`` series; ``last`` serves as close.

    ``mapping`` has instrument_id and daily_prefix.  One row per instrument
    and date with any series of its prefix; a field without a value is NULL.
    When a sheet repeats a date, the largest value of the field is taken.
    """
    side = mapping.where(F.col("daily_prefix").isNotNull()).select("instrument_id", "daily_prefix")
    if side.limit(BROADCAST_MAX_SHEETS + 1).count() <= BROADCAST_MAX_SHEETS:
        side = F.broadcast(side)
    split = long.select(
        "date",
        F.substring_index("series_id", "|", 1).alias("daily_prefix"),
        F.substring_index("series_id", "|", -1).alias("field"),
        "value",
    )
    rows = split.join(side, "daily_prefix", "inner")

    def field(name):
        return F.max(F.when(F.col("field") == name, F.col("value")))

    agg = rows.groupBy("instrument_id", "date").agg(
        field("open").alias("open"),
        field("high").alias("high"),
        field("low").alias("low"),
        field("close").alias("_close"),
        field("last").alias("_last"),
        field("volume").alias("volume"),
    )
    return agg.select(
        "instrument_id", "date", "open", "high", "low", F.coalesce("_close", "_last").alias("close"), "volume"
    )
