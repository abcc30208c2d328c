import os
import tempfile
import uuid

import pytest

from barcast.session import STORE_NAMESPACE_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barcast-test-checkpoints-"))
    # stored tables of this run go to their own namespace, so stream and upsert
    # jobs process their input instead of finding it already stored
    session.conf.set(STORE_NAMESPACE_CONF, f"test-{uuid.uuid4().hex[:12]}")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="barcast-test-")
