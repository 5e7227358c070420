import os
from pathlib import Path

import pytest

from cratehouse.session import build_session, changed_settings
from tests.markets import make_dirty_market
from tests.support import FORCE_SHUFFLE_SETTINGS, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Export the dirty marketplace dataset and return its location."""
    return write_export(tmp_path_factory.mktemp("messy"), **make_dirty_market())


@pytest.fixture
def export(tmp_path_factory):
    """Return a function that writes the given tables to a new export and returns its location."""
    return lambda **tables: write_export(tmp_path_factory.mktemp("export"), **tables)


@pytest.fixture
def scattered(spark):
    with changed_settings(spark, FORCE_SHUFFLE_SETTINGS):
        yield
