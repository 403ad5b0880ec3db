import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.tables import write_data_dir

PROJECT_ROOT = Path(__file__).resolve().parent.parent

# The tests run thousands of tiny jobs, which finish too quickly to benefit from the C2 JIT.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.executorEnv.PYTHONPATH", str(PROJECT_ROOT))
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def server_logs():
    """Return a data directory of realistic size and distribution."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_logs(tmp_path_factory):
    """Create a small data directory of edge cases: ties, duplicates, gaps and malformed records."""
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_logs(tmp_path_factory):
    """Create a data directory with a saved model and otherwise empty tables."""
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["server_logs", "awkward_logs", "empty_logs"])
def data_dir(request):
    return request.getfixturevalue(request.param)
