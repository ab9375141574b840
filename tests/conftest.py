import os
import tempfile

import pytest

from marquee.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marquee-test-")
    session = build_session("local[4]", shuffle_partitions=4, extra={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.marquee.warehouse.dir": os.path.join(scratch, "warehouse")})
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")
