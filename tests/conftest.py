"""Shared Spark session and registry fixtures."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from cohortsmith.session import create_session, session_settings
from cohortsmith.storage import Folder
from tests.registries import make_edge_case_tables, write_registry
from tests.support import SimulatedInterruption

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast so every operator takes its large-input code path, as on a cluster."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that interrupts jobs just before or after a table write under a path."""
    failure_points = {}
    write_table = Folder.write_table

    def write_or_interrupt(folder, *args, **kwargs):
        for location, after_writing in list(failure_points.items()):
            if Path(folder.path).is_relative_to(location):
                if after_writing:
                    write_table(folder, *args, **kwargs)
                raise SimulatedInterruption
        return write_table(folder, *args, **kwargs)

    @contextmanager
    def interrupt_at(location: Path, after_writing: bool = False):
        failure_points[location] = after_writing
        yield
        del failure_points[location]

    monkeypatch.setattr(Folder, "write_table", write_or_interrupt)
    return interrupt_at


@pytest.fixture(scope="session")
def sample_registry() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_registry(tmp_path_factory) -> str:
    return write_registry(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_registry(tmp_path_factory) -> str:
    return write_registry(tmp_path_factory.mktemp("empty"))
