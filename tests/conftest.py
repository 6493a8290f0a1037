"""Shared Spark session and warehouse fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cohortwatch.operators import lookup
from cohortwatch.session import start_session
from tests.builders import build_edge_case_warehouse

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the root directory of the sample warehouses."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(samples: str) -> str:
    """Return the path of the smallest sample warehouse."""
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Build a small synthetic warehouse of edge-case rows."""
    return build_edge_case_warehouse(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def warehouse(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case warehouses."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_slices(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that even ten rows span several tasks."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def nothing_is_small(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force every join to use its non-broadcast code path."""
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
