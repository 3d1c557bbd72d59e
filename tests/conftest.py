import os
from pathlib import Path

import pytest

from geocensus.session import build_session
from tests import country

# Disable partition coalescing and automatic broadcast joins so small inputs are shuffled as they would be on a cluster.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Short runs benefit more from memory page reuse and fast JIT warm-up than from peak throughput.
        "spark.driver.extraJavaOptions": "-Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    # Hadoop spawns a process to set permissions on each local file, and checksum files would double the file count.
    session._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        session._jsc.hadoopConfiguration()
    ).setWriteChecksum(False)
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL settings for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    settings(LARGE_DATA_CONF)


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a second session that uses `LARGE_DATA_CONF` and a time zone far from UTC."""
    session = spark.newSession()
    for key, value in {
        **LARGE_DATA_CONF,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample tables, which cover about 1,200 wards."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the small, dirty edge-case tables from `country` and return their directory."""
    return country.write_tables(
        tmp_path_factory.mktemp("awkward"), country.make_edge_case_tables()
    )
