"""Aggressor side codes.

Ingest codes the vendor's side letter as A -> 1, B -> 2, N -> 0.  The
footprint and delta tables count code 1 as the buy (``buy_code=1``), while
large-trade events label code 2 as ``B``; both conventions are kept as the
tables define them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor side letters and their stored codes.
SIDE_CODES = {"A": 1, "B": 2, "N": 0}


def encode_side_text(side: Column) -> Column:
    """SMALLINT code of a text side: exact A, B, N, or an integer numeral; else NULL.

    Case and spaces count, so ``a`` and `` B`` are invalid.
    """
    code = F.when(side == "A", F.lit(SIDE_CODES["A"]))
    code = code.when(side == "B", F.lit(SIDE_CODES["B"])).when(side == "N", F.lit(SIDE_CODES["N"]))
    code = code.when(side.rlike(r"^-?\d{1,5}$"), side.try_cast("smallint"))
    return code.cast("smallint")


def event_side(code: Column) -> Column:
    """Event label of a side code: 2 -> B, 1 -> S, anything else -> N."""
    return F.when(code == 2, "B").when(code == 1, "S").otherwise("N")
