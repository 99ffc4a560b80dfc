import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterline.session import build_session
from meterline.sources.warehouse import Warehouse
from tests import side_by_side
from tests.builders import make_edge_case_tables, write_inputs

pytest.register_assert_rewrite("tests.comparison")


def pytest_addoption(parser):
    side_by_side.add_options(parser)


def pytest_runtestloop(session):
    return side_by_side.run_modules(session)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("managed")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            # The suite runs thousands of queries too short to benefit from the optimising JIT.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_root() -> Path:
    """Root directory of the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(tables_root) -> str:
    """Directory of realistic tables with about 22,000 trips."""
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables, each split across three files."""
    return write_inputs(
        tmp_path_factory.mktemp("odd"), files=3, **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of empty input tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)
