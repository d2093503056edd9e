import os
from contextlib import ExitStack, contextmanager

import pytest
from hypothesis import HealthCheck, settings

from tablewright.session import get_session, create_local_df
from tablewright.sources.manifest import Manifest
from tablewright.sources.namespace import Namespace
from tests.helpers import SimulatedCrash, configured, pretending_large, write_tables
from tests.odd_tables import make_edge_case_tables

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that resolves the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], f"sf{scale}")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def frame(spark):
    return lambda ddl, *rows: create_local_df(spark, rows, ddl)


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace(spark, str(tmp_path / "tables"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda setting, value: stack.enter_context(
            configured(spark, setting, value)
        )


@pytest.fixture
def as_if_large(spark):
    with pretending_large(spark):
        yield


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that injects a crash just before or after the nth commit and expects it to be raised."""

    @contextmanager
    def inject_crash(nth=1, after=False):
        original_publish, calls = Manifest.publish, []

        def publish_with_crash(manifest, state):
            calls.append(state)
            if len(calls) != nth or after:
                original_publish(manifest, state)
            if len(calls) == nth:
                raise SimulatedCrash("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Manifest, "publish", publish_with_crash)
            yield

    return inject_crash
