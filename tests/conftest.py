import os
from pathlib import Path

import pytest

from ridegauge.session import build_session
from tests.odd_rows import make_edge_case_rows
from tests.support import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Use an unusual UTC offset (+05:45) to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(spark, data_root) -> Tables:
    """Return the smallest generated dataset. Tests must treat it as read-only."""
    return Tables(data_root / "sf0.001")


@pytest.fixture(scope="session")
def rough(spark, data_root, tmp_path_factory) -> Tables:
    """Return the medium generated dataset plus handwritten edge-case rows. Tests must treat it as read-only."""
    generated_tables = Tables(data_root / "sf0.01")
    combined_tables = Tables(tmp_path_factory.mktemp("rough"))
    for table_name, edge_case_rows in make_edge_case_rows().items():
        combined_tables.add(
            table_name, generated_tables.rows(table_name) + edge_case_rows
        )
    return combined_tables


@pytest.fixture
def tables(spark, tmp_path) -> Tables:
    """Return an empty table directory for a test to populate."""
    return Tables(tmp_path / "tables")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
