import os
import tempfile

import pytest

from commentlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="commentlens-tests-")
    session = build_session("local[4]", app_name="commentlens-tests", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
