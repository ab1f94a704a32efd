from __future__ import annotations

import os
from pathlib import Path

import pytest

from playmart.session import build_session
from playmart.sources.tables import TableFolder
from tests.archives import EDGE_CASE_ROWS, write_archive

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "playmart-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir / 'derby.log'}",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # Use a time zone with DST to check that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tables(spark, tmp_path) -> TableFolder:
    return TableFolder(spark, tmp_path / "tables")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archives(data_dir, tmp_path_factory) -> dict[str, str]:
    """Return the paths of three feed archives: realistic sample data, edge cases, and empty."""
    return {
        "sample": str(data_dir / "sf0.001"),
        "odd": write_archive(tmp_path_factory.mktemp("odd"), **EDGE_CASE_ROWS),
        "empty": write_archive(tmp_path_factory.mktemp("empty")),
    }
