"""Adding columns that a batch function computes from each document's text, without moving rows between tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A batch's texts are handed on in groups of about this many bytes, so one task's memory follows the longest text, not the batch.
GROUP_BYTES = 8 << 20
#: Bytes of rows that Spark hands to a Python worker at once, about.  Its usual 10,000 rows of text would take several times that, in the worker
#: as well as in the executor that fills and empties the batches.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Have Spark hand rows to Python workers in batches of ``BATCH_BYTES``."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def text_groups(texts: list[bytes | None], group_bytes: int = GROUP_BYTES) -> Iterator[list[bytes | None]]:
    """``texts`` in order, in groups of about ``group_bytes`` with at least one text each."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or b"")
        if size >= group_bytes:
            yield group
            group, size = [], 0
    if group:
        yield group


def add_text_columns(
    documents: DataFrame, added: str, compute: Callable[[list[bytes | None]], list[tuple]], keep: list[str] | None = None, text: str = "text"
) -> DataFrame:
    """``documents`` with the columns of the DDL schema ``added``.

    ``compute`` gets UTF-8 texts (None for null) and returns one tuple for each.  ``keep`` names the columns to return besides (default
    all); a kept column whose name an added one takes is left out.
    """
    bound_batches(documents.sparkSession)
    new = T._parse_datatype_string(added)
    kept = [c for c in (documents.columns if keep is None else keep) if c not in new.names]
    numbered = documents.select(F.col(f"`{text}`").cast("binary").alias("_text"), *(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)))
    schema = T.StructType([f for f in numbered.schema if f.name != "_text"] + new.fields)
    types = [T.StructType([f]) for f in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_types = [to_arrow_schema(t).field(0).type for t in types]
        for batch in batches:
            rows = [row for group in text_groups(batch.column(0).to_pylist()) for row in compute(group)]
            columns = [pa.array([row[i] for row in rows], type=kind) for i, kind in enumerate(arrow_types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], names=schema.names)

    out = numbered.mapInArrow(run, schema)
    return out.select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(kept)), *new.names)
