import os
import tempfile

import pytest

from runlens.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="runlens-test-")
    session = build_session("local[4]", "runlens-tests", shuffle_partitions=4,
                            **{"spark.checkpoint.dir": scratch + "/checkpoints",
                               "spark.sql.warehouse.dir": scratch + "/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
