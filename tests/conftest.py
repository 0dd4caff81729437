import os

import pytest

from textmine.session import make_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the corpus tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = make_session("local[4]", "textmine-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")
