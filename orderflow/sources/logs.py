"""The small logs of a store: appended to by every run, and cut short by snapshots so that reading them stays cheap.

Each append is a folder of its own under ``<root>/_log/<log>/``, named so that names sort in the order of the runs.  Where many have gathered,
a snapshot, named after the last of them, keeps the entries that still count; readers start from the newest snapshot.  Folders whose write
didn't finish are not read.  One writer per store at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Appends after which a snapshot is worth writing; a read opens at most about this many folders.
MOST_APPENDS = 32
_SNAPSHOT = ".all"


def run_name() -> str:
    """A name for a run's folders; names of later runs sort behind it."""
    return f"{datetime.now(timezone.utc):b%Y%m%d%H%M%S%f}"


def _folder(root: str, log: str) -> str:
    return f"{root.rstrip('/')}/_log/{log}"


def _finished(spark: SparkSession, folder: str) -> list[str]:
    """Names of the finished folders since the newest snapshot, which comes first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern)
    names = sorted(f.getPath().getParent().getName() for f in files or [])
    newest = max((i for i, name in enumerate(names) if name.endswith(_SNAPSHOT)), default=0)
    return names[newest:]


def read_log(spark: SparkSession, root: str, log: str, schema: T.StructType | str) -> DataFrame:
    """The log's entries, without those that a snapshot left out; an empty frame of ``schema`` where there are none."""
    folder = _folder(root, log)
    names = _finished(spark, folder)
    return spark.read.schema(schema).parquet(*(f"{folder}/{name}" for name in names)) if names else spark.createDataFrame([], schema)


def append_log(root: str, log: str, run: str, rows: DataFrame) -> None:
    """Adds ``rows`` as the entries of ``run``; run again under the same name, they replace what it left."""
    rows.repartition(1).write.mode("overwrite").parquet(f"{_folder(root, log)}/{run}")


def shorten_log(spark: SparkSession, root: str, log: str, schema: T.StructType | str, current: Callable[[DataFrame], DataFrame]) -> None:
    """Writes a snapshot of the entries that ``current`` keeps, if enough runs have appended since the last one."""
    folder = _folder(root, log)
    names = _finished(spark, folder)
    if len(names) > MOST_APPENDS:
        current(read_log(spark, root, log, schema)).repartition(1).write.mode("overwrite").parquet(f"{folder}/{names[-1]}{_SNAPSHOT}")
