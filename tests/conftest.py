import os
from pathlib import Path

import pytest

from inciscope import Warehouse, build_session
from tests.odd_catalog import ALL_TABLES, generate_edge_case_tables
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def large_tables(monkeypatch):
    """Set the size threshold to zero so every stored table is treated as large."""
    monkeypatch.setattr("inciscope.sources.warehouse.LARGE_TABLE_BYTES", 0)


@pytest.fixture(params=["small_tables", "large_tables"])
def any_table_size(request):
    """Run a test both with and without the `large_tables` fixture."""
    if request.param == "large_tables":
        request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("empty"), {table: [] for table in ALL_TABLES}
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty snapshots."""
    return request.getfixturevalue(request.param)
