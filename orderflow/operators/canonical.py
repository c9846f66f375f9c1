"""Canonical trades and one-second bars from delivered rows.

Delivered rows carry the raw file they came from (``source_file``).  Files
are chosen from the catalog, rows are validated and cast, and each row gets
its instrument, trading date and session flag.  Nothing is deduplicated:
repeated prints stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.sessions import seconds_of_day
from orderflow.functions.sides import encode_side_text
from orderflow.operators.instruments import assign_instrument
from orderflow.operators.sessions import split_sessions, tag_bar_sessions, tag_trade_sessions
from orderflow.sources.catalog import latest_per_date
from orderflow.sources.tables import BAR_COLUMNS, TRADE_COLUMNS, nonempty_or_fail, require_columns, small_rows

# Files in a selection above this count are joined by shuffle rather than broadcast
# (a path and a date are about 100 bytes, so the broadcast list stays near 10 MB).
BROADCAST_MAX_FILES = 100_000

TRADE_OUTPUT = (
    "instrument_id", "session", "date", "ts_event", "ts_recv", "symbol",
    "price", "size", "side", "sequence", "flags",
)
BAR_OUTPUT = (
    "instrument_id", "session", "date", "ts_event", "symbol", "open", "high", "low", "close", "volume",
)


def _files_side(files: DataFrame) -> DataFrame:
    """The chosen file list as a small stored table, broadcast when within bounds.

    The list is written to the shared work folder and read back first.
    Otherwise the optimizer copies the catalog's filters on the file name
    (the date parsed by regular expressions must not be NULL) through the
    join key onto every delivered row, and evaluates them per row; a table
    read back from Parquet has no such constraints (a checkpoint keeps them).
    """
    from orderflow.session import stored_copy

    chosen = stored_copy(files.select(F.col("file_path").alias("source_file"), "file_date"), "chosen-files")
    if chosen.count() <= BROADCAST_MAX_FILES:
        chosen = F.broadcast(chosen)
    return chosen


def rows_of_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Delivered rows whose ``source_file`` is one of ``files``, with its ``file_date``."""
    return rows.join(_files_side(files), "source_file", "inner")


def trade_files(catalog: DataFrame) -> DataFrame:
    """The trade files an ingest loads: per file date, the latest non-empty delivery."""
    return latest_per_date(catalog, "trades")


def bar_files(catalog: DataFrame) -> DataFrame:
    """All non-empty dated one-second bar files."""
    return catalog.where((F.col("dataset_kind") == "ohlcv-1s") & F.col("file_date").isNotNull())


def validate_trades(raw: DataFrame, refs: DataFrame) -> DataFrame:
    """Cast raw trade rows and give each its instrument and a ``reject_reason`` (NULL if valid).

    Side letters A, B, N become 1, 2, 0; an integer numeral passes as its
    number; a numeric side column passes through.  Invalid: a NULL
    ts_event, symbol, price or size, any other side, or a symbol matching
    no instrument root.
    """
    require_columns(raw, TRADE_COLUMNS, "trades")
    side_type = raw.schema["side"].dataType
    if isinstance(side_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        side = F.col("side").cast("smallint")
    else:
        side = encode_side_text(F.col("side"))
    typed = raw.select(
        "source_file",
        *([c for c in ("file_date",) if c in raw.columns]),
        F.col("ts_event").cast("timestamp").alias("ts_event"),
        F.col("ts_recv").cast("timestamp").alias("ts_recv"),
        F.col("symbol").cast("string").alias("symbol"),
        F.col("price").cast("double").alias("price"),
        F.col("size").cast("long").alias("size"),
        side.alias("side"),
        F.col("side").cast("string").alias("raw_side"),
        F.col("sequence").cast("long").alias("sequence"),
        F.col("flags").cast("long").alias("flags"),
    )
    tagged = assign_instrument(typed, refs.select("instrument_id", "symbol_root"))
    reason = (
        F.when(F.col("ts_event").isNull(), "null ts_event")
        .when(F.col("symbol").isNull(), "null symbol")
        .when(F.col("price").isNull(), "null price")
        .when(F.col("size").isNull(), "null size")
        .when(F.col("side").isNull(), "invalid side")
        .when(F.col("instrument_id").isNull(), "unknown instrument")
    )
    return tagged.withColumn("reject_reason", reason)


def canonical_trades(
    tape: DataFrame,
    catalog: DataFrame,
    refs: DataFrame,
    files: DataFrame | None = None,
    only_session: str | None = None,
    keep_source: bool = False,
) -> DataFrame:
    """Valid trades of the chosen files, once as FULL and again as RTH in regular hours.

    ``files`` defaults to the latest delivery per file date.  ``date`` is the
    UTC date of ts_event.
    """
    chosen = trade_files(catalog) if files is None else files
    valid = validate_trades(rows_of_files(tape, chosen), refs).where(F.col("reject_reason").isNull())
    out = split_sessions(tag_trade_sessions(valid), only_session)
    extra = ["source_file", "file_date"] if keep_source else []
    return out.select(*TRADE_OUTPUT, *extra)


def rejected_trades(tape: DataFrame, catalog: DataFrame, refs: DataFrame, files: DataFrame | None = None):
    """Rows of the chosen trade files that fail validation, with the reason."""
    chosen = trade_files(catalog) if files is None else files
    bad = validate_trades(rows_of_files(tape, chosen), refs).where(F.col("reject_reason").isNotNull())
    return bad.select(
        "source_file", "file_date", "reject_reason", "ts_event", "ts_recv", "symbol", "price", "size",
        "raw_side", "sequence", "flags",
    )


def symbol_filter(include_regex: str | None = None, exclude_regex: str | None = None):
    """Predicate: symbol matches ``include_regex`` at its start and ``exclude_regex`` nowhere.

    Unset patterns keep everything; a NULL symbol fails any set pattern.
    """
    keep = F.lit(True)
    if include_regex:
        keep = keep & F.coalesce(F.col("symbol").rlike("^(?:" + include_regex + ")"), F.lit(False))
    if exclude_regex:
        keep = keep & ~F.coalesce(F.col("symbol").rlike(exclude_regex), F.lit(True))
    return keep


def canonical_bars(
    bars: DataFrame,
    catalog: DataFrame,
    refs: DataFrame,
    include_regex: str | None = None,
    exclude_regex: str | None = None,
    only_session: str | None = None,
    check_nonempty: bool = True,
    sessions: bool = True,
    files: DataFrame | None = None,
    keep_source: bool = False,
) -> DataFrame:
    """One-second bars of ``files`` (default: all dated ones), tagged with instrument, local date and session.

    ``date`` is the local date in the instrument's zone and regular hours come
    from its settings.  Symbols matching no root are dropped.  When the
    filters leave no row the job fails.  ``sessions=False`` returns the tagged
    rows before the session split (with ``is_rth``).
    """
    require_columns(bars, BAR_COLUMNS, "ohlcv_1s")
    chosen = bar_files(catalog) if files is None else files
    rows = rows_of_files(bars, chosen).where(symbol_filter(include_regex, exclude_regex))
    extra = ["source_file"] if keep_source else []
    typed = rows.select(
        F.col("ts_event").cast("timestamp").alias("ts_event"),
        F.col("symbol").cast("string").alias("symbol"),
        *[F.col(c).cast("double").alias(c) for c in ("open", "high", "low", "close")],
        F.col("volume").cast("long").alias("volume"),
        *extra,
    )
    # Regular hours become seconds on the settings side (one row per instrument), not per bar.
    refs = refs.withColumns(
        {"rth_start_s": seconds_of_day(F.col("rth_start")), "rth_end_s": seconds_of_day(F.col("rth_end"))}
    )
    zones = [r[0] for r in small_rows(refs.select("rth_tz").distinct(), 1000, "time zones") if r[0] is not None]
    tagged = assign_instrument(typed, refs).where(F.col("instrument_id").isNotNull())
    tagged = tag_bar_sessions(tagged, zones)
    if check_nonempty:
        nonempty_or_fail(tagged, "no one-second bars left after the symbol filters")
    if not sessions:
        return tagged.select("instrument_id", "ts_event", "symbol", "open", "high", "low", "close", "volume",
                             "date", "is_rth")
    return split_sessions(tagged, only_session).select(*BAR_OUTPUT, *extra)
