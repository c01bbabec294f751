import os
import tempfile

import pytest

from wardrobe.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
SMALL = f"{DATA_DIR}/sf0.001"
MEDIUM = f"{DATA_DIR}/sf0.01"
ODD = f"{DATA_DIR}/odd"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="wardrobe-ck-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="wardrobe-test-")
