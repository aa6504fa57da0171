import pytest


@pytest.fixture
def no_python_in_tasks(monkeypatch):
    """Fail the test if a Python function is sent to executors or rows are collected via Arrow."""

    def fail_test(*_):
        pytest.fail("an operator of pure Spark SQL left the JVM")

    monkeypatch.setattr("pyspark.core.rdd._prepare_for_python_RDD", fail_test)
    for method in ("toArrow", "toPandas"):
        monkeypatch.setattr(
            f"pyspark.sql.classic.dataframe.DataFrame.{method}", fail_test
        )
