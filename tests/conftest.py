import os
import sys
from pathlib import Path

import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from skein.session import local_session

    s = local_session(cores=8, shuffle_partitions=8, app="skein-tests",
                      checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    base = os.environ["TEST_DATA_DIR"]
    return base


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_root(data_root):
    return os.path.join(data_root, "odd")
