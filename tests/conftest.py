"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_data
from wardbook.session import configure_session
from wardbook.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The suite generates code for thousands of plans, which would fill the default cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # AQE would otherwise coalesce tiny inputs into one partition and hide boundary bugs.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2kb",
    }
    # Retry each failed task once, to mimic retries on a cluster.
    session = (
        SparkSession.builder.master("local[*, 2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure_session(session)


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return data folders by name: two sample sizes, handwritten edge cases and empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "odd": odd_data.write_tables(tmp_path_factory.mktemp("odd")),
        "empty": odd_data.write_tables(
            tmp_path_factory.mktemp("empty"), with_rows=False
        ),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
