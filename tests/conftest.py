from __future__ import annotations

import os
from pathlib import Path

import pytest

from propensity.runtime import BROADCAST_BYTES, HISTOGRAM_BYTES, WINDOW_ROWS
from propensity.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import settings

# Thresholds that force small test inputs through the large-data code paths.
LARGE_DATA_SETTINGS = {
    WINDOW_ROWS.setting: "0",
    BROADCAST_BYTES.setting: "0",
    HISTOGRAM_BYTES.setting: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def large_data_routes(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small_data_routes", "large_data_routes"])
def either_route(request, spark):
    """Run a test on both the small- and large-data code paths, which must give the same results."""
    with settings(
        spark, LARGE_DATA_SETTINGS if request.param == "large_data_routes" else {}
    ):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(tiny_dir), folder)
    return str(folder)
