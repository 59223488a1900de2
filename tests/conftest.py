import pytest

from tastemill.session import build_session
from tastemill.sources.tables import TABLES
from tests.odd_tables import make_rows, write_tables
from tests.support import TINY_LIMITS, get_sample_dir, create_isolated_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            "-Djdk.lang.Process.launchMechanism=VFORK"
        ),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "3000",
        # `traffic` looks up every stage of its jobs, but Spark retains only 1,000 stages by default.
        "spark.ui.retainedStages": "100000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tastemill-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with broadcasting disabled and a low hot-key threshold."""
    return create_isolated_session(
        spark, TINY_LIMITS | {"spark.sql.shuffle.partitions": "3"}
    )


@pytest.fixture(scope="session")
def sample():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return write_tables(make_rows(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_tables({name: [] for name in TABLES}, tmp_path_factory.mktemp("empty"))
