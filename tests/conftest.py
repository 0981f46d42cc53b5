import os
import tempfile

import pytest

from stockroom.session import build_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data sets (and ``odd``)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="stockroom-tests", shuffle_partitions=8,
                            conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockroom-test-ckpt-"))
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="stockroom-test-")
