"""Shared pytest fixtures."""

from __future__ import annotations

import uuid

import pyarrow.parquet as pq
import pytest

from assayline import Warehouse, build_session
from assayline.spec import SPEC_TABLE
from tests.support import data_root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "assayline-tests",
        {
            # Allow one retry per task to mimic cluster behavior.
            "spark.master": "local[*,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")


@pytest.fixture(scope="session")
def small_folders(tmp_path_factory):
    """Return paths to the smallest dataset, the edge-case dataset if present, and a copy with only spec rows."""
    root = data_root()
    empty_dir = tmp_path_factory.mktemp("empty")
    for path in (root / "sf0.001").glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem == SPEC_TABLE else table.slice(0, 0),
            empty_dir / path.name,
        )
    edge_case_dirs = [root / "odd"] if (root / "odd").is_dir() else []
    return [str(folder) for folder in (root / "sf0.001", *edge_case_dirs, empty_dir)]
