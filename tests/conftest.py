import os
from pathlib import Path

import pytest

from vigil.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("vigil-tests", cores=4, shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(data_root / "odd")


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
