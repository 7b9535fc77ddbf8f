import os
import tempfile

import pytest
from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession


def _data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cohortlens-tests-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("cohortlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    SparkContext._ensure_initialized()
    if not SparkConf().contains("spark.checkpoint.dir"):
        builder = builder.config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(_data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(_data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(_data_dir(), "odd")
