"""Fixtures shared by all tests."""

import os
import time
from pathlib import Path

import pytest

from shoptrail import build_session
from tests.shops import write_edge_case_shop_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # collect() returns timestamps in the Python process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    temp_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        "shoptrail-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample shops sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    """Write a small shop dataset of edge-case rows and return its path."""
    return write_edge_case_shop_tables(tmp_path_factory.mktemp("odd"))
