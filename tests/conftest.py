"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from floorledger.session import get_session
from floorledger.sources.warehouse import Warehouse
from tests import awkward_data

JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "3",
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # Results must not depend on the time zone. This one is far from UTC and skips 30 December 2011.
            "spark.sql.session.timeZone": "Pacific/Apia",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_data.write(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {})
