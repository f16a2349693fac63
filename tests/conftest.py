import os

import pytest
from pyspark.sql import SparkSession

from tillbook.session import build_session

# Jobs on tiny inputs finish long before the JVM's optimising compiler would pay off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """A non-UTC session that forces large-table plans: no auto-broadcast or AQE coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture(params=["spark", "large_spark"])
def any_spark(request) -> SparkSession:
    """Run a test with both small-table and large-table query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The sample data directory, with one subdirectory per scale factor."""
    return os.environ["TEST_DATA_DIR"]
