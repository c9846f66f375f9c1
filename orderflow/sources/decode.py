"""Decoding raw vendor files into rows on the executors.

The vendor's binary codecs are third-party libraries, so the decoder is a
caller-supplied function ``decoder(path) -> iterable of pandas DataFrames``
that yields a file's rows in batches.  Spark distributes the file list so
that each task decodes one file, streaming its batches through Arrow; no
file is read whole on the driver, and files larger than the binary file
source's 2 GiB content limit are fine since only the path travels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# File lists above this size are spread by hash instead of one file per task.
MAX_FILES_ONE_PER_TASK = 100_000


def decode_files(
    files: DataFrame,
    decoder: Callable[[str], Iterable[pd.DataFrame]],
    schema: T.StructType,
    path_col: str = "file_path",
) -> DataFrame:
    """Rows of every file in ``files`` decoded by ``decoder``, with ``source_file`` added.

    ``schema`` is the decoded row schema (without ``source_file``).  Batches
    are cast to it on the executor, so a decoder may yield looser types.
    """
    out_schema = T.StructType([*schema.fields, T.StructField("source_file", T.StringType())])
    paths = files.select(F.col(path_col).alias("_path")).distinct()
    n = paths.limit(MAX_FILES_ONE_PER_TASK + 1).count()
    if n == 0:
        return files.sparkSession.createDataFrame([], out_schema)
    if n <= MAX_FILES_ONE_PER_TASK:
        numbered = paths.withColumn("_i", F.row_number().over(Window.orderBy("_path")))
        spread = numbered.repartitionByRange(n, "_i").drop("_i")
    else:
        spread = paths.repartition("_path")
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["_path"]:
                for part in decoder(path):
                    if len(part) == 0:
                        continue
                    frame = part.reindex(columns=names)
                    frame["source_file"] = path
                    yield frame

    return spread.mapInPandas(run, out_schema)
