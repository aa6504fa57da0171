import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from loanloom.models.metrics import accuracy, format_report
from loanloom.session import build_session
from tests import books

pytest.register_assert_rewrite("tests.comparing")

# The tests run thousands of tiny jobs, for which the optimizing JIT compiler never pays off.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn600m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def settings(spark):
    """Return a context manager that temporarily overrides Spark configuration values."""

    @contextmanager
    def override_conf(overrides):
        previous = {name: spark.conf.get(name) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def cramped(settings):
    """Force large-input code paths on small data: no broadcast joins, about eight rows per task."""
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    ):
        yield


def _get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return books.write_tables(
        tmp_path_factory.mktemp("odd"), books.make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return books.write_tables(tmp_path_factory.mktemp("empty"), {})
