import os
from pathlib import Path

import pytest

from railtally.catalogue import discover_queries
from railtally.session import build_session, local_settings
from railtally.sources.lake import Lake
from railtally.sources.scratch import generate_unique_name
from railtally.sources.warehouse import Warehouse
from tests.builders import write_tables
from tests.unruly import Railway

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time to expose any reliance on UTC."""
    settings = local_settings(cores=3, memory="6g") | {
        "spark.sql.session.timeZone": "Europe/Helsinki",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to a sample dataset with six weeks of realistic railway data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def unruly_tables() -> dict[str, list[dict]]:
    return Railway(seed=1).tables()


@pytest.fixture(scope="session")
def unruly_data(tmp_path_factory, unruly_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("unruly"), unruly_tables)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a catalogue query by name on the given runs and other tables."""

    def run_query(name, runs, **tables):
        return discover_queries()[name](
            spark, write_tables(tmp_path, {"train_runs": runs, **tables})
        )

    return run_query


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, generate_unique_name(), str(tmp_path / "warehouse"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
