import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def spark():
    from meteoloom.session import build_session
    session = build_session("local[4]", app_name="meteoloom-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not (sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meteoloom-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    """The smallest stored test tables."""
    from frames import data_dir
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    """Tables with nulls, repeated rows and repeated keys."""
    from frames import data_dir
    return data_dir("odd")


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="meteoloom-scratch-")


def pytest_configure(config):
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
