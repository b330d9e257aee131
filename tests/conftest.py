import os
import tempfile

import pytest

from bourse.session import get_session


@pytest.fixture(scope="session")
def spark():
    s = get_session("local[4]", app="bourse-tests", shuffle_partitions=4)
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        root = tempfile.mkdtemp(prefix="bourse-test-checkpoints-")
        s.sparkContext.setCheckpointDir(root)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
