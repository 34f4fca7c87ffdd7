import os
import tempfile

import pytest

from vulnlake.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="vulnlake-tests", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vulnlake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="vulnlake-test-")
