import os
from pathlib import Path

import duckdb
import pytest

from tests import awkward_dataset
from threadloom.session import LOCAL_SETTINGS, build_session
from threadloom.sources.scratch import scratch_scope


def pytest_addoption(parser):
    choices = (
        "a folder under TEST_DATA_DIR, or 'awkward' or 'empty' for a generated one"
    )
    parser.addoption(
        "--dataset",
        default="sf0.01",
        help=f"the dataset that queries run on: {choices}",
    )


@pytest.fixture(scope="session")
def session():
    overrides = {
        **LOCAL_SETTINGS,
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    spark = build_session("threadloom-tests", overrides)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture(params=["small tables", "as if huge"])
def either_table_size(request, monkeypatch):
    """Run a test a second time with every table treated as large, so that join inputs are pre-filtered."""
    if request.param == "as if huge":
        monkeypatch.setattr("threadloom.operators.partitioning.SMALL_TABLE_BYTES", -1)


@pytest.fixture(scope="session")
def data_dir(request, session, tmp_path_factory):
    name = request.config.getoption("dataset", "sf0.01")
    if name in ("awkward", "empty"):
        return awkward_dataset.write(
            tmp_path_factory.mktemp(name), empty=name == "empty"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def duck(data_dir):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)
        yield connection
