import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from orderflow.session import prepare_session


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("orderflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderflow-test-ckpt-"))
    prepare_session(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def one_instrument(spark, sf001):
    """The tables with the settings of one instrument and the files of one month only, so that stores have few partitions."""
    folder = tempfile.mkdtemp(prefix="orderflow-one-")
    for name in ("tape_trades", "second_bars"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    for name, kept in (("instrument_refs", "instrument_id = 'ES'"), ("raw_files", "file_path rlike '2024-?03-?[0-9]{2}'")):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).where(kept).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
