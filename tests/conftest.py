import pytest

from tests.raw_data import write_raw_tables
from wattscreen.runtime.scratch import CHECKPOINT_DIR_KEY
from wattscreen.runtime.session import create_session
from wattscreen.sources.warehouse import Warehouse

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    # The test tables are too small to benefit from the JVM's optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a small data directory that covers every kind of edge-case row."""
    return write_raw_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def set_conf(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        spark.conf.set(key, value)
