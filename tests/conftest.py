import os
import tempfile

import pytest

from revlens.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4)
    # Tests run on one machine, so a fresh scratch folder serves as the shared one.
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
