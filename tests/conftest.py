import os
import tempfile

import pytest

from fleetspark.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="fleetspark-test-")
    session = build_session("local[4]", "fleetspark-tests", 8,
                            {"spark.checkpoint.dir": checkpoint,
                             "spark.driver.memory": "4g"})
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
