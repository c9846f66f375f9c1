"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "tape_trades", "second_bars", "raw_files", "daily_wide", "sheet_cells", "instrument_refs",
    "coverage_log", "stored_dates", "late_trades", "late_files",
)


class Result:
    """Rows and column names of a DuckDB query."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows

    def __len__(self):
        return len(self.rows)


def duckdb_rows(tables_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def norm(value):
    """A comparable form: UTC-naive ISO timestamps, ISO dates, numbers to 9 significant digits."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer() and abs(value) < 1e15:
            return int(value)
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _pick(rows, positions):
    return Counter(tuple(norm(row[i]) for i in positions) for row in rows)


def _same_but_for_rounding(got: list[tuple], want: list[tuple]) -> bool:
    """Whether rows that differ do so only by the rounding of their numbers."""
    number = lambda v: isinstance(v, (int, float)) and not isinstance(v, bool)
    in_order = lambda rows: sorted(rows, key=lambda row: [f"{v:.6g}" if number(v) else str(v) for v in row])
    alike = lambda a, b: math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-11) if number(a) and number(b) else a == b
    return len(got) == len(want) and all(all(map(alike, a, b)) for a, b in zip(in_order(got), in_order(want), strict=True))


def assert_same_rows(spark_df, expected: Result, columns=None):
    """Spark rows equal the reference rows on ``columns`` (default all), as multisets."""
    columns = list(columns or spark_df.columns)
    got = _pick(spark_df.collect(), [spark_df.columns.index(c) for c in columns])
    want = _pick(expected.rows, [expected.columns.index(c) for c in columns])
    if got != want and not _same_but_for_rounding(list((got - want).elements()), list((want - got).elements())):
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ on {columns}: spark {sum(got.values())} vs reference {sum(want.values())}\n"
            f"only in reference: {missing}\nonly in spark: {extra}"
        )
