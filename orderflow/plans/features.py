"""A store of daily features, kept under the hash of their spec and built again only where their inputs changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.features import CHANGE_5, LEVEL, SERIES, Feature, feature_rows, one_value_a_date
from orderflow.plans.daily import sheets_long, wide_long
from orderflow.plans.inputs import Inputs
from orderflow.session import shared_work_dir, stored_copy
from orderflow.sources.logs import append_log, read_log, run_name
from orderflow.sources.store import table_path

_KEY = ("spec_hash", *SERIES, "inputs")
_LOG_SCHEMA = "spec_hash string, dataset_id string, series_id string, inputs string, run string"
_ROWS_SCHEMA = (
    "dataset_id string, series_id string, date date, transform string, source_date date, raw double, value double, spec_hash string, run string"
)


def _fingerprints(values: DataFrame) -> DataFrame:
    """``inputs`` of each series: a digest of its values and of the dates that all series have together."""
    digest = lambda items: F.sha2(F.array_join(F.array_sort(items), ","), 256)
    calendar = values.agg(digest(F.collect_set(F.col("date").cast("string")))).scalar()
    own = digest(F.collect_list(F.concat_ws("=", "date", "value")))
    return values.groupBy(*SERIES).agg(own.alias("own")).select(*SERIES, F.concat_ws(":", "own", calendar).alias("inputs"))


def refresh_features(spark: SparkSession, root: str, series: DataFrame, features: tuple[Feature, ...] = (LEVEL, CHANGE_5)) -> DataFrame:
    """Rows of ``features`` for every series (dataset_id, series_id, date, value), from the store under ``root``.

    Only features that the store lacks for a series with these inputs are built.  What a broken run left is not read.
    """
    values = stored_copy(one_value_a_date(series), "daily_values")
    hashes = F.array(*[F.lit(f.spec_hash) for f in features])
    wanted = stored_copy(_fingerprints(values).select(F.explode(hashes).alias("spec_hash"), *SERIES, "inputs"), "wanted_features")
    missing = stored_copy(wanted.join(read_log(spark, root, "features", _LOG_SCHEMA), list(_KEY), "left_anti"), "missing_features")
    if not missing.isEmpty():
        run = run_name()
        built = [feature_rows(values, f, missing.where(F.col("spec_hash") == f.spec_hash)).withColumn("spec_hash", F.lit(f.spec_hash)) for f in features]
        rows = reduce(DataFrame.unionByName, built).withColumn("run", F.lit(run))
        rows.write.mode("append").partitionBy("spec_hash", "run").parquet(table_path(root, "features"))
        append_log(root, "features", run, missing.select(*_KEY, F.lit(run).alias("run")))
    current = read_log(spark, root, "features", _LOG_SCHEMA).join(wanted, list(_KEY), "left_semi").drop("inputs")
    stored = spark.read.schema(_ROWS_SCHEMA).parquet(table_path(root, "features"))
    return stored.join(current, ["spec_hash", "run", *SERIES], "left_semi").drop("spec_hash", "run")


def feature_panel(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Levels and five-date changes of all daily series, normalized; by default from a store that lasts as long as the session."""
    inp = Inputs(spark, tables_dir)
    return refresh_features(spark, store_root or f"{shared_work_dir(spark)}/feature_store", wide_long(inp).unionByName(sheets_long(inp)))
