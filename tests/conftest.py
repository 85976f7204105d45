import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from courtline.session import build_session

    s = build_session("local[4]", shuffle_partitions=8, app_name="courtline-tests")
    if not s.conf.get("spark.checkpoint.dir", None):
        ckpt = tempfile.mkdtemp(prefix="courtline-test-ckpt-")
        s.conf.set("spark.checkpoint.dir", ckpt)
        s.sparkContext.setCheckpointDir(ckpt)
    yield s
    s.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="courtline-test-")
