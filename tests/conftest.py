import os
import tempfile

import pytest

from tidewater.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tidewater-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
              "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tidewater-warehouse-")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="tidewater-test-")
