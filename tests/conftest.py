import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from cuadra.session import build_session
    s = build_session("local[4]", shuffle_partitions=4, checkpoint_dir=tempfile.mkdtemp(prefix="cuadra-test-"),
                      driver_memory="4g")
    yield s


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
