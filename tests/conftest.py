import os
import tempfile
import uuid

import pytest

from cartpulse.session import RUN_TAG, build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("local[*]", "cartpulse-tests", conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartpulse-state-"))
    session.conf.set(RUN_TAG, uuid.uuid4().hex)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    return f"{data_root()}/odd"


@pytest.fixture(scope="session")
def tmp_root(spark, tmp_path_factory):
    return str(tmp_path_factory.mktemp("cartpulse"))
