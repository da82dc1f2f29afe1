from __future__ import annotations

import os
import tempfile

import pytest

from feedkit.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(app="feedkit-tests", cores="4", partitions=8)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedkit-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
