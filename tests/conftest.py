import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from starloom.session import builder, checkpoint_root
    scratch = tempfile.mkdtemp(prefix="starloom-tests-")
    session = (builder("local[4]", shuffle_partitions=4)
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    # Keeps a checkpoint folder the session already names; sets a temporary one otherwise.
    checkpoint_root(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def tmp_tables(tmp_path):
    """A fresh folder for tables a test builds."""
    return str(tmp_path)
