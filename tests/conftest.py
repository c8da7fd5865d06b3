import os
from pathlib import Path

import pytest

from cropstar.session import build_session
from cropstar.sources.warehouse import Warehouse
from tests.odd_rows import copy_with_edge_case_rows
from tests.support import connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimising compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            # Exercise multiple partitions even though the inputs would fit in one.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Use a non-UTC zone, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark):
    with Warehouse.temporary(spark) as empty_warehouse:
        yield empty_warehouse


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_dir, tmp_path_factory) -> str:
    """Return a folder containing the mid-sized tables with edge-case rows added."""
    return copy_with_edge_case_rows(
        data_dir / "sf0.01", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def small_tables(data_dir, tmp_path_factory) -> str:
    """Return a folder containing the smallest tables with edge-case rows added."""
    return copy_with_edge_case_rows(
        data_dir / "sf0.001", tmp_path_factory.mktemp("small-tables")
    )


@pytest.fixture(scope="session")
def duck(tables):
    return connect_duckdb(tables)
