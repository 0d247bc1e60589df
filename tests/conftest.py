"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
sets is taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parent.parent
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and odd table sets")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    from vigil.session import build_session
    scratch = tempfile.mkdtemp(prefix="vigil-tests-")
    session = build_session("local[4]", "vigil-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "shared"),
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return str(data_dir() / "odd")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def table_folder(request) -> str:
    return str(data_dir() / request.param)
