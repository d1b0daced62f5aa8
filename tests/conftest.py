"""Shared fixtures: a local Spark session and the folder of the test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from shelfwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="shelfwatch-tests-")
    session = build_session("local[4]", "shelfwatch-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": f"{work}/work",
        "spark.default.parallelism": "4",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> Path:
    """The small copy of the tables with nulls, repeated rows and repeated keys, beside the scale folders."""
    folder = data_dir / "odd"
    if not folder.exists():
        pytest.skip("no odd tables beside the scale folders")
    return folder


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return str(data_dir / "sf0.001")
