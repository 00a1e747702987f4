import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def spark():
    from paylake.session import build_session

    scratch = tempfile.mkdtemp(prefix="paylake-tests-")
    session = build_session("local[4]", "paylake-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": scratch,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


def rows(df):
    """Rows of a DataFrame as a sorted list of plain tuples."""
    return sorted((tuple(r) for r in df.collect()), key=repr)
