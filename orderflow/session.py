"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for timestamps, adaptive execution (runtime broadcast of small sides, partition coalescing,
# skew splitting) and dynamic partition overwrite for the partitioned stores.
_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rebalanced writes rely on this to split a heavy (instrument, session, date) over tasks.
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Partitioned stores hold thousands of (instrument, session, date) folders;
    # list them with a parallel job rather than one folder at a time on the driver.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "8",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators assume; returns the same session."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and job output.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``).
    Only a local session without one gets a private temporary folder, so
    tests run unconfigured; on a cluster an unset directory is an error,
    since a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderflow-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared work folder for one run's output."""
    base = shared_work_dir(spark).rstrip("/")
    return f"{base}/orderflow-runs/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """``df`` written once to the shared checkpoint folder and read back, with its lineage cut.

    For a result that a plan reads twice (a union and an anti join on it, or
    a count and a join), so the work behind it runs once.  The copy lives on
    the folder every executor can reach, so losing an executor loses nothing.
    """
    shared_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_copy(df, label: str):
    """``df`` written as a Parquet table under the shared work folder and read back.

    Unlike ``materialize``, the copy carries nothing of the plan that made it:
    a checkpoint keeps the original plan's constraints, which the optimizer
    then copies through join keys onto the other side of a join.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
