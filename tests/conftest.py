import os
import shutil
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from tidewater.session import build_session

    session = build_session("local[4]", "tidewater-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
    })
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    path = tempfile.mkdtemp(prefix="tidewater-test-")
    yield path
    shutil.rmtree(path, ignore_errors=True)
