import os
import tempfile

import pytest

from ohlcspark.session import ensure_checkpoint_dir, local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(8)
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="ohlcspark-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def small_blocks(spark):
    """Cut series into short blocks so that halos and block carries are exercised."""
    spark.conf.set("ohlcspark.block_rows", "700")
    yield 700
    spark.conf.unset("ohlcspark.block_rows")
