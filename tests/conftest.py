import os

import pytest

from barframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", shuffle_partitions=8, app="barframe-tests", driver_memory="4g")


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]
