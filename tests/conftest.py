"""Shared fixtures. TEST_DATA_DIR must point to the directory containing sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from sensorlake.operators.skew import MAX_ROWS_PER_KEY_CONF
from sensorlake.session import start_session
from sensorlake.sources.tables import Table
from sensorlake.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.builders import write_dataset
from tests.measuring import logged_work

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST. Results must not depend on the session time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark configuration for the duration of the test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def at_scale(configure):
    """Force large-table query plans: disable automatic broadcast joins and set the hot key threshold to 50 rows."""
    configure(
        {
            MAX_ROWS_PER_KEY_CONF: "50",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256b",
        }
    )


@pytest.fixture(params=["as_small", "at_scale"])
def any_scale(request):
    """Run a test with both small-table and large-table query plans."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that injects a one-time failure when a given table version is published."""

    def inject_failure(table_name, version_number, expected_exception=RuntimeError):
        original_publish = Table.publish

        def fail_once(table, version):
            if table.path.endswith(table_name) and version.number == version_number:
                monkeypatch.setattr(Table, "publish", original_publish)
                raise RuntimeError("stopped on purpose")
            original_publish(table, version)

        monkeypatch.setattr(Table, "publish", fail_once)
        return pytest.raises(expected_exception, match="stopped on purpose")

    return inject_failure


@pytest.fixture
def measure(spark, configure, tmp_path_factory):
    """Return a factory for context managers that capture Spark `ExecutionMetrics` for their block."""
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    return lambda: logged_work(spark, tmp_path_factory.mktemp("events"))


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over the dataset directories. The edge-case dataset runs with large-table query plans."""
    if request.param == "awkward":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(f"{request.param}_dir")
