"""Reference SQL (DuckDB) for the queries whose result SQL can state exactly.

Each ``sql/<name>.sql`` file is one query over the input tables registered
as views by name.  Shared steps (choosing files, validating trades, tagging
sessions) live in ``sql/_<step>.sql`` and are spliced in where a query file
says ``{{step}}``.  Tests run these against the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _text(name: str) -> str:
    return resources.files("orderflow.plans").joinpath("sql", f"{name}.sql").read_text()


def _expand(text: str, depth: int = 0) -> str:
    if depth > 5:
        raise ValueError("include nesting too deep")
    return _INCLUDE.sub(lambda m: _expand(_text("_" + m.group(1)), depth + 1), text)


_RUN_COLUMNS = re.compile(r"^-- run columns: (.*)$", re.MULTILINE)


def run_columns(sql: str) -> set:
    """Columns a statement cannot state because they depend on the run (named in a header comment)."""
    m = _RUN_COLUMNS.search(sql)
    return {c.strip() for c in m.group(1).split(",")} if m else set()


def reference_sql(exact_only: bool = False) -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query with a reference statement.

    ``exact_only`` leaves out statements with run-dependent columns.
    """
    folder = resources.files("orderflow.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        name = entry.name
        if name.endswith(".sql") and not name.startswith("_"):
            text = _expand(entry.read_text())
            if exact_only and run_columns(text):
                continue
            out[name[:-4]] = text
    return out
