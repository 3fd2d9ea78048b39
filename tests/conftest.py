import os

import pytest


@pytest.fixture(scope="session")
def spark():
    from closeout_engine.session import build_session

    session = build_session("local[4]", app_name="closeout-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"
