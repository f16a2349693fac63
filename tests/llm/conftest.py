import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def session(spark) -> SparkSession:
    """A session with few partitions, since every Python task has a fixed overhead."""
    llm_session = spark.newSession()
    llm_session.conf.set("spark.sql.shuffle.partitions", "3")
    llm_session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    return llm_session


@pytest.fixture(scope="session")
def corpus_dir(sample_dir) -> str:
    return f"{sample_dir}/sf0.001"
