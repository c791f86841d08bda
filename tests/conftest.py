import os
import tempfile

import pytest

from cardmill.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cardmill-test-")
    session = build_session(
        "local[4]", app_name="cardmill-tests", shuffle_partitions=4,
        conf={"spark.driver.memory": "6g", "spark.checkpoint.dir": f"{scratch}/ckpt"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="cardmill-run-")
