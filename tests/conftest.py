import os
import tempfile

import pytest

from panelforge.session import build_session


def data_root(scale: str) -> str:
    """Folder of test tables at ``scale`` (sf0.001, sf0.01, sf0.1 or odd)."""
    base = os.environ["TEST_DATA_DIR"]
    if scale == "odd":
        odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
        return os.path.join(base, "odd") if os.path.isdir(os.path.join(base, "odd")) else odd
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelforge-test-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")
