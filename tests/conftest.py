import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from touchline.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "touchline-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": f"{scratch}/shared",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(spark):
    """A new folder for one test, under the session's shared folder."""
    from touchline.session import shared_dir

    path = tempfile.mkdtemp(prefix="t-", dir=shared_dir(spark).replace("file:", ""))
    return path
