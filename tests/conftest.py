import os
import tempfile

import pytest

from bullpen.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="bullpen-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="bullpen-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark):
    return tempfile.mkdtemp(prefix="bullpen-case-", dir=spark.conf.get("spark.checkpoint.dir"))
