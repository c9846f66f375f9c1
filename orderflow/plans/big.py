"""Large-print queries: one instrument, session and date range, blending real and proxy sources.

The canonical rows are derived from the delivered tables here, so the scans
are narrowed before any join: the tape and the bars are filtered on the
instrument's symbol root (``StringStartsWith``, pushed into the Parquet
scan) and on a ts_event range that covers the partitions read.  The exact
partition and time rules are applied afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.operators.big_trades import EVENT_COLUMNS, Threshold, blend_events, select_big, uncovered
from orderflow.operators.canonical import canonical_bars, canonical_trades
from orderflow.operators.flow import trade_events
from orderflow.operators.proxy import proxy_events
from orderflow.operators.resample import big_trade_bubbles as bubbles_of
from orderflow.operators.size_history import daily_percentiles, size_histogram
from orderflow.operators.thresholds import lookback, percentile_cutoff as pct_cutoff, zscore_cutoff as z_cutoff
from orderflow.plans.bars import store_bars
from orderflow.plans.inputs import Inputs
from orderflow.plans.jobs import ingest_trades
from orderflow.plans.refresh import PROXY_SIZES, TRADE_SIZES, DerivedTable, read_minutes, stale_partitions
from orderflow.session import fresh_dir, stored_copy
from orderflow.sources.loads import read_rows
from orderflow.sources.store import scan_partitions, write_partitioned
from orderflow.sources.tables import bounded_broadcast, small_rows

# Instrument settings above this many rows are joined by shuffle.
MAX_BROADCAST_INSTRUMENTS = 100_000

# Query defaults.
INSTRUMENT = "ES"
SESSION = "FULL"
START = dt.date(2024, 2, 5)
END = dt.date(2024, 2, 16)
WINDOW_DAYS = 63
PCT = 99.0
Z = 2.5

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("ts_event", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("side", T.StringType()),
    ]
)


def _settings(inp: Inputs, instrument_id: str):
    rows = small_rows(inp.refs.where(F.col("instrument_id") == instrument_id), 1, "instrument settings")
    if not rows:
        raise ValueError(f"unknown instrument {instrument_id!r}")
    return rows[0]


def _first_read_date(start: dt.date, threshold: Threshold) -> dt.date:
    if threshold.method == "fixed_count":
        return start
    return start - dt.timedelta(days=threshold.window_days)


def _ts_range(first: dt.date, end: dt.date):
    lo = F.to_timestamp(F.lit((first - dt.timedelta(days=1)).isoformat()))
    hi = F.to_timestamp(F.lit((end + dt.timedelta(days=2)).isoformat()))
    return (F.col("ts_event") >= lo) & (F.col("ts_event") < hi)


def real_events(inp: Inputs, instrument_id: str | None, session: str | None, first: dt.date | None,
                end: dt.date | None, root: str | None = None) -> DataFrame:
    """Signed trade events of one instrument (or all) whose UTC date can fall in [first, end] (all dates if unset)."""
    tape = inp.tape if first is None else inp.tape.where(_ts_range(first, end))
    if root is not None:
        tape = tape.where(F.col("symbol").startswith(root))
    trades = canonical_trades(tape, inp.catalog, inp.refs, only_session=session)
    if instrument_id is not None:
        trades = trades.where(F.col("instrument_id") == instrument_id)
    return trade_events(trades)


def estimated_events(inp: Inputs, instrument_id: str | None, session: str | None, first: dt.date | None,
                     end: dt.date | None, root: str | None = None) -> DataFrame:
    """Proxy events of one instrument (or all) whose New York date can fall in [first, end] (all dates if unset)."""
    bars = inp.second_bars if first is None else inp.second_bars.where(_ts_range(first, end))
    if root is not None:
        bars = bars.where(F.col("symbol").startswith(root))
    canon = canonical_bars(bars, inp.catalog, inp.refs, only_session=session, check_nonempty=False)
    if instrument_id is not None:
        canon = canon.where(F.col("instrument_id") == instrument_id)
    return proxy_events(canon)


def _stored_big(spark, root: str, sizes: DerivedTable, events_of, instrument_id: str, session: str, start: dt.date, end: dt.date,
                threshold: Threshold) -> DataFrame:
    """Large events from stored rows.  Where the size histograms are up to date, the lookback comes from them and its rows aren't read."""
    first, history = _first_read_date(start, threshold), None
    if threshold.method != "fixed_count" and stale_partitions(spark, root, sizes).isEmpty():
        history = scan_partitions(read_minutes(spark, root, sizes), instrument_id, session, first, end)
        first = max(first, start - dt.timedelta(days=1))  # a New York day reaches into the next UTC day
    rows = scan_partitions(read_rows(spark, root, sizes.source), instrument_id, session, first, end)
    return select_big(events_of(rows), start, end, threshold, history=history)


def find_big_trades(
    inp: Inputs,
    instrument_id: str = INSTRUMENT,
    session: str = SESSION,
    start_date=START,
    end_date=END,
    real: Threshold | None = Threshold("fixed_count"),
    proxy: Threshold | None = Threshold("fixed_count"),
    source_mode: str = "real_then_proxy",
    sort: bool = True,
    store_root: str | None = None,
) -> DataFrame:
    """Large prints of one instrument and session, blended by ``source_mode``, ordered by ts_event.

    An unset source counts as empty; fixed minimum sizes default to the
    instrument's settings (min_size_real, min_size_proxy).  An empty result
    keeps the five event columns.

    Events come from the delivered tables, or with ``store_root`` from the
    stored canonical tables there (``trades`` and ``ohlcv_1s``, as the
    ingest jobs write them), read with partition pruning on instrument,
    session and the dates needed; absent partitions give no events.
    """
    start = dt.date.fromisoformat(str(start_date))
    end = dt.date.fromisoformat(str(end_date))
    ref = _settings(inp, instrument_id)
    need_real = real is not None and source_mode != "proxy_only"
    need_proxy = proxy is not None and source_mode != "real_only"
    real_big = proxy_big = None
    if need_real:
        if real.method == "fixed_count" and real.min_size is None:
            real = Threshold("fixed_count", min_size=int(ref["min_size_real"]))
        if store_root is None:
            events = real_events(inp, instrument_id, session, _first_read_date(start, real), end, ref["symbol_root"])
            real_big = select_big(events, start, end, real)
        else:
            real_big = _stored_big(inp.spark, store_root, TRADE_SIZES, trade_events, instrument_id, session, start, end, real)
    if need_proxy:
        if proxy.method == "fixed_count" and proxy.min_size is None:
            proxy = Threshold("fixed_count", min_size=int(ref["min_size_proxy"]))
        if store_root is None:
            events = estimated_events(inp, instrument_id, session, _first_read_date(start, proxy), end, ref["symbol_root"])
            proxy_big = select_big(events, start, end, proxy)
        else:
            proxy_big = _stored_big(inp.spark, store_root, PROXY_SIZES, proxy_events, instrument_id, session, start, end, proxy)
    out = blend_events(real_big, proxy_big, source_mode)
    if out is None:
        return inp.spark.createDataFrame([], EVENT_SCHEMA)
    out = out.select(*EVENT_COLUMNS)
    return out.orderBy("ts_event") if sort else out


def big_trades(spark, tables_dir: str) -> DataFrame:
    """Large prints of ES FULL, 2024-02-05 to 02-16: fixed sizes, real then proxy."""
    return find_big_trades(Inputs(spark, tables_dir))


def big_trades_stored(spark, tables_dir: str) -> DataFrame:
    """The same large prints from stored trades and one-second bars, reading only the partitions asked for."""
    inp = Inputs(spark, tables_dir)
    store = fresh_dir(spark, "big_trades_stored")
    ingest_trades(inp.spark, inp.tape, inp.catalog, inp.refs, store)
    store_bars(inp, store)
    return find_big_trades(inp, store_root=store)


def big_real_fixed(spark, tables_dir: str) -> DataFrame:
    """Real trades at or above the instrument's fixed minimum size."""
    return find_big_trades(Inputs(spark, tables_dir), proxy=None, source_mode="real_only")


def big_real_pct(spark, tables_dir: str) -> DataFrame:
    """Real trades at or above the lookback 99th percentile of trade size."""
    t = Threshold("rolling_pct", pct=PCT, window_days=WINDOW_DAYS)
    return find_big_trades(Inputs(spark, tables_dir), real=t, proxy=None, source_mode="real_only")


def big_real_zscore(spark, tables_dir: str) -> DataFrame:
    """Real trades at or above lookback mean + 2.5 sample deviations."""
    t = Threshold("z_score", z=Z, window_days=WINDOW_DAYS)
    return find_big_trades(Inputs(spark, tables_dir), real=t, proxy=None, source_mode="real_only")


def big_proxy_fixed(spark, tables_dir: str) -> DataFrame:
    """Estimated prints at or above the instrument's fixed proxy minimum."""
    return find_big_trades(Inputs(spark, tables_dir), real=None, source_mode="proxy_only")


def big_proxy_pct(spark, tables_dir: str) -> DataFrame:
    """Estimated prints at or above the lookback 99th percentile of proxy event size."""
    t = Threshold("rolling_pct", pct=PCT, window_days=WINDOW_DAYS)
    return find_big_trades(Inputs(spark, tables_dir), real=None, proxy=t, source_mode="proxy_only")


def big_proxy_zscore(spark, tables_dir: str) -> DataFrame:
    """Estimated prints at or above lookback mean + 2.5 sample deviations of proxy size."""
    t = Threshold("z_score", z=Z, window_days=WINDOW_DAYS)
    return find_big_trades(Inputs(spark, tables_dir), real=None, proxy=t, source_mode="proxy_only")


def big_trades_both_sources(spark, tables_dir: str) -> DataFrame:
    """Large real and proxy prints together, overlaps kept."""
    return find_big_trades(Inputs(spark, tables_dir), source_mode="both")


def big_trades_proxy_then_real(spark, tables_dir: str) -> DataFrame:
    """z-score real prints, plus percentile proxy prints on UTC days without a real one."""
    return find_big_trades(
        Inputs(spark, tables_dir),
        real=Threshold("z_score", z=Z, window_days=WINDOW_DAYS),
        proxy=Threshold("rolling_pct", pct=PCT, window_days=WINDOW_DAYS),
        source_mode="proxy_then_real",
    )


def _lookback_events(inp: Inputs, start: dt.date, window_days: int) -> DataFrame:
    first = start - dt.timedelta(days=window_days)
    events = real_events(inp, None, None, first, start)
    read = events.where(F.col("date").between(F.lit(first), F.lit(start)))
    return lookback(read, start)


def percentile_cutoff(spark, tables_dir: str, start_date=START, window_days: int = WINDOW_DAYS,
                      pct: float = PCT) -> DataFrame:
    """Lookback percentile cutoff of real trade size per instrument and session."""
    inp = Inputs(spark, tables_dir)
    return pct_cutoff(_lookback_events(inp, dt.date.fromisoformat(str(start_date)), window_days), pct)


def zscore_cutoff(spark, tables_dir: str, start_date=START, window_days: int = WINDOW_DAYS,
                  z: float = Z) -> DataFrame:
    """Lookback mean + z sample deviations of real trade size per instrument and session."""
    inp = Inputs(spark, tables_dir)
    return z_cutoff(_lookback_events(inp, dt.date.fromisoformat(str(start_date)), window_days), z)


def _above_own_lookback(events: DataFrame, source: str, window_days: int, pct: float) -> DataFrame:
    """Events at or above the cutoff that their own UTC day's lookback gives for their instrument and session."""
    cutoffs = daily_percentiles(stored_copy(size_histogram(events), "size_history"), window_days, pct)
    day = F.to_date("ts_event")
    in_day = events.where(F.col("ts_event") <= F.timestamp_seconds(F.unix_timestamp(day) + 86_399)).withColumn("day", day)
    kept = in_day.join(cutoffs, ["instrument_id", "session", "day"]).where(F.col("size") >= F.col("cutoff"))
    return kept.select("instrument_id", "session", F.col("day").alias("date"), F.lit(source).alias("source"), "cutoff", *EVENT_COLUMNS)


def big_trade_history(spark, tables_dir: str, window_days: int = WINDOW_DAYS, pct: float = PCT) -> DataFrame:
    """The large prints of every instrument, session and UTC day, each day measured against the days before it.

    Events from trades; where an instrument and session have no large trade on a day, events estimated from bars.  Later data never changes an
    earlier day.  The events are written by instrument, session and date and returned as stored.
    """
    inp = Inputs(spark, tables_dir)
    real = stored_copy(_above_own_lookback(real_events(inp, None, None, None, None), "real", window_days, pct), "large_trades")
    proxy = _above_own_lookback(estimated_events(inp, None, None, None, None), "proxy", window_days, pct)
    days = ["instrument_id", "session", "date"]
    out = real.unionByName(proxy.join(real.select(*days).distinct(), days, "left_anti"))
    path = fresh_dir(spark, "big_trade_history")
    write_partitioned(out, path, ["ts_event", "symbol"])
    return inp.spark.read.schema(out.schema).parquet(path).select(*out.columns)


def uncovered_proxy_events(spark, tables_dir: str, start_date=START, end_date=END) -> DataFrame:
    """Proxy big prints on UTC days without a real big print, for every instrument and session."""
    inp = Inputs(spark, tables_dir)
    start = dt.date.fromisoformat(str(start_date))
    end = dt.date.fromisoformat(str(end_date))
    sizes = bounded_broadcast(inp.refs.select("instrument_id", "min_size_real", "min_size_proxy"),
                              MAX_BROADCAST_INSTRUMENTS)
    real = real_events(inp, None, None, start, end).join(sizes, "instrument_id")
    proxy = estimated_events(inp, None, None, start, end).join(sizes, "instrument_id")
    fixed = Threshold("fixed_count")
    real_big = select_big(real, start, end, fixed, min_size_col="min_size_real")
    proxy_big = select_big(proxy, start, end, fixed, min_size_col="min_size_proxy")
    return uncovered(proxy_big, real_big).select("instrument_id", "session", *EVENT_COLUMNS)


def big_trade_bubbles(spark, tables_dir: str, interval_minutes: int = 5, offset_minutes: int = 0,
                      source_mode: str = "real_then_proxy") -> DataFrame:
    """Bubble overlay of N-minute candles, for every instrument, session and date.

    Large prints are those at or above each instrument's fixed minimum size
    (min_size_real for trades, min_size_proxy for the estimate from bars),
    blended by ``source_mode`` per instrument, session and UTC date; they are
    then counted and summed per window, symbol and side.
    """
    inp = Inputs(spark, tables_dir)
    sizes = bounded_broadcast(inp.refs.select("instrument_id", "min_size_real", "min_size_proxy"),
                              MAX_BROADCAST_INSTRUMENTS)
    real = real_events(inp, None, None, None, None).join(sizes, "instrument_id")
    proxy = estimated_events(inp, None, None, None, None).join(sizes, "instrument_id")
    real_big = real.where(F.col("size") >= F.col("min_size_real"))
    proxy_big = proxy.where(F.col("size") >= F.col("min_size_proxy"))
    cols = ["instrument_id", "session", *EVENT_COLUMNS]
    blended = blend_events(real_big.select(*cols), proxy_big.select(*cols), source_mode)
    return bubbles_of(blended, interval_minutes, offset_minutes)
