import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import generate_edge_case_tables
from tests.support import write_test_tables
from tests.worked_example import TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # These three settings only reduce per-query overhead for the many small test queries.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        # Use a time zone with daylight saving time to expose results that depend on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    return write_test_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_test_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1, size=300)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    specs = generate_edge_case_tables(seed=1, size=10)
    return write_test_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(specs, []))
