"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession

from millrace.frames import create_literal_df
from millrace.operators import skew
from millrace.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a SparkSession with one task retry and a DST time zone, which must not affect any result."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("millrace tests", "local[4,2]", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to realistic tables with a few thousand rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Return the path to realistic tables large enough to test models and estimates."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Write small tables with many nulls, ties, duplicates and boundary values, and return their path."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample_data", "odd_data"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema string and rows."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def namespace(spark) -> str:
    """Create an empty catalog namespace and return its name."""
    name = f"test_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


@pytest.fixture
def stop_once(monkeypatch) -> Callable[[type, str], None]:
    """Simulate a job interruption by making a method raise after its next call completes."""

    def inject_failure(cls: type, method_name: str) -> None:
        original_method = getattr(cls, method_name)

        def call_then_raise(*args, **kwargs):
            monkeypatch.setattr(cls, method_name, original_method)
            original_method(*args, **kwargs)
            raise RuntimeError("stopped for the test")

        monkeypatch.setattr(cls, method_name, call_then_raise)

    return inject_failure


@pytest.fixture
def as_if_huge(configure, monkeypatch) -> None:
    """Simulate large tables: disable auto-broadcast and partition coalescing, and treat any frequent key as skewed."""
    monkeypatch.setattr(skew, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(skew, "MIN_CROWDED_ROWS", 1)
    configure(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
