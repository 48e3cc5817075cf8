import os

import pytest
from row_checks import duck_for

from reelcast.session import build_session


def _data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "reelcast-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def data_root():
    """Folder of one data set below TEST_DATA_DIR: sf0.001, sf0.01, sf0.1 or the odd-rows copy."""
    def folder(name):
        return os.path.join(_data_root(), name)
    return folder


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)
