"""Shared fixtures for the Spark session and test data directories."""

import pytest
from pyspark.sql import SparkSession

from newsweir import schemas, storage
from tests import odd_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC, to expose time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def scratch_removed_afterwards(spark):
    with storage.scratch_scope(spark):
        yield


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of a test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, original in original_values.items():
        if original is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, setting):
    """Run a test twice: with default settings and with broadcast joins disabled."""
    if request.param == "shuffle":
        setting("spark.newsweir.broadcastBytes", "-1")
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    """Create a data directory with a small set of edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows.TABLES)


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    """Create a data directory in which every table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(schemas.TABLES, [])
    )
