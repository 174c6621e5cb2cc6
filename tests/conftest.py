import os
import sys
import tempfile

import pytest

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, os.path.dirname(HERE))
sys.path.insert(0, HERE)

from flowtide.session import local_session, ship_package

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session(cores=4, shuffle_partitions=4, checkpoint_dir=ckpt)
    s.sparkContext.setLogLevel("ERROR")
    ship_package(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA, "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(DATA, "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(DATA, "odd")
